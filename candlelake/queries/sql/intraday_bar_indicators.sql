-- uses: clean_points
SELECT * EXCLUDE (money), close_price / lag(close_price) OVER series - 1 AS bar_return,
       avg(close_price) OVER (series ROWS 19 PRECEDING) AS sma_20,
       sum(money) OVER same_day / nullif(sum(volume) OVER same_day, 0) AS day_vwap
FROM (
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, data_timestamp) AS window_start,
           arg_min(close_price, data_timestamp) AS open_price, max(close_price) AS high_price,
           min(close_price) AS low_price, arg_max(close_price, data_timestamp) AS close_price,
           sum(volume)::BIGINT AS volume, count(*) AS tick_count, sum(close_price * volume) AS money
    FROM clean_points
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY symbol ORDER BY window_start),
       same_day AS (PARTITION BY symbol, window_start::DATE ORDER BY window_start)
