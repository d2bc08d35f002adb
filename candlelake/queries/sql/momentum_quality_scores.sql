-- uses: clean_bars
SELECT symbol, trade_date, coalesce(100 * close / lag(close, 21) OVER trend - 100, 0) AS momentum_score_1m,
       coalesce(100 * close / lag(close, 63) OVER trend - 100, 0) AS momentum_score_3m,
       coalesce(100 * close / lag(close, 126) OVER trend - 100, 0) AS momentum_score_6m,
       coalesce(100 * close / lag(close, 252) OVER trend - 100, 0) AS momentum_score_12m, quality_score
FROM clean_bars
WINDOW trend AS (PARTITION BY symbol ORDER BY bar)
