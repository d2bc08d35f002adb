-- uses: clean_bars
SELECT symbol, trade_date,
       nullif(regr_slope(move, market) OVER (paired ROWS 59 PRECEDING), 'NaN') AS beta_60d,
       nullif(regr_slope(move, market) OVER (paired ROWS 251 PRECEDING), 'NaN') AS beta_252d,
       nullif(corr(move, market) OVER (paired ROWS 29 PRECEDING), 'NaN') AS vn_index_correlation_30d
FROM clean_bars
LEFT JOIN (
    SELECT trade_date, avg(move) AS market FROM clean_bars JOIN listings USING (symbol) WHERE is_vn30 GROUP BY ALL
) USING (trade_date)
WINDOW paired AS (PARTITION BY symbol ORDER BY bar)
