-- uses: timed_ticks
SELECT *, close_price - open_price AS price_change, 100 * price_change / open_price AS price_change_pct,
       high_price - low_price AS high_low_spread, 100 * high_low_spread / low_price AS high_low_spread_pct,
       (high_price + low_price + close_price) / 3 AS typical_price,
       if(volume > 0, value / volume, close_price) AS vwap
FROM (
    SELECT timeframe, symbol, time_bucket(timeframe::INTERVAL, event_time) AS window_start,
           first(close_price ORDER BY tick) AS open_price, max(close_price) AS high_price,
           min(close_price) AS low_price, last(close_price ORDER BY tick) AS close_price,
           sum(volume)::BIGINT AS volume, sum(value) AS value, count(*) AS tick_count,
           first(source ORDER BY tick) AS source
    FROM (SELECT *, unnest(['1 minute', '5 minutes']) AS timeframe FROM timed_ticks)
    GROUP BY ALL
)
