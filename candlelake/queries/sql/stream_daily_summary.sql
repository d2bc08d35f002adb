-- uses: timed_ticks
SELECT symbol, event_time::DATE AS trading_date, first(close_price ORDER BY tick) AS open_price,
       max(close_price) AS high_price, min(close_price) AS low_price,
       last(close_price ORDER BY tick) AS close_price, sum(volume)::BIGINT AS volume, sum(value) AS value,
       count(*) AS tick_count, first(source ORDER BY tick) AS primary_source
FROM timed_ticks
GROUP BY ALL
