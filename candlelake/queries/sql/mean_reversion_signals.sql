-- uses: clean_bars
WITH scored AS (
    SELECT symbol, trade_date,
           if(bar >= 20 AND max(close) OVER recent > min(close) OVER recent,
              (close - avg(close) OVER recent) / stddev_samp(close) OVER recent, NULL) AS z_score
    FROM clean_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY bar ROWS 19 PRECEDING)
), held AS (
    SELECT *, coalesce(last_value(
        CASE WHEN abs(round(z_score, 9)) >= 2 THEN -sign(z_score) WHEN abs(round(z_score, 9)) <= 0.5 THEN 0 END
        IGNORE NULLS
    ) OVER (PARTITION BY symbol ORDER BY trade_date), 0)::INT AS held_position
    FROM scored
)
SELECT *, ['SELL', 'HOLD', 'BUY'][
    2 + sign(held_position - lag(held_position, 1, 0) OVER (PARTITION BY symbol ORDER BY trade_date))
] AS signal_type
FROM held
