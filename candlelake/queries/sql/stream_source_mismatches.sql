-- uses: timed_ticks
SELECT symbol, window_start, first(source) OVER preferred AS base_source, source AS other_source,
       first(price) OVER preferred AS base_price, price AS other_price, price / base_price - 1 AS deviation
FROM (
    SELECT symbol, date_trunc('minute', event_time) AS window_start, source, arg_max(close_price, tick) AS price
    FROM timed_ticks
    WHERE source IN ('SSI', 'VNDirect', 'TCBS')
    GROUP BY ALL
)
WINDOW preferred AS (
    PARTITION BY symbol, window_start ORDER BY list_position(['SSI', 'VNDirect', 'TCBS'], source)
)
QUALIFY abs(price - base_price) * 50 > base_price
