-- uses: accepted_silver
WITH one_year AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY data_timestamp) AS previous
    FROM accepted_silver
    WHERE data_timestamp::DATE >= (SELECT max(data_timestamp)::DATE - 365 FROM accepted_silver)
)
SELECT symbol, data_timestamp, close, close / previous - 1 AS returns_1d,
       close / lag(close, 21) OVER series - 1 AS returns_21d,
       avg(close) OVER (series ROWS 19 PRECEDING) AS sma_20,
       avg(close) OVER (series ROWS 199 PRECEDING) AS sma_200,
       avg(close) OVER (series ROWS 11 PRECEDING) - avg(close) OVER (series ROWS 25 PRECEDING) AS macd,
       (sum(coalesce(sign(close - previous), 0) * volume) OVER series)::DOUBLE AS on_balance_volume,
       (0.4 + 0.4 * if(inaccurate, 0.5, 1) + 0.2 * trust)::DOUBLE AS quality_score
FROM one_year
WINDOW series AS (PARTITION BY symbol ORDER BY data_timestamp)
QUALIFY data_timestamp::DATE = max(data_timestamp::DATE) OVER ()
