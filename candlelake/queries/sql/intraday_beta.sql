-- uses: clean_points
-- Every interval against every member's interval that overlaps it.
WITH spans AS (
    SELECT symbol, data_timestamp::DATE AS trade_date, lag(data_timestamp) OVER day AS opens, data_timestamp AS closes,
           ln(close_price / lag(close_price) OVER day) AS move
    FROM clean_points
    WINDOW day AS (PARTITION BY symbol, data_timestamp::DATE ORDER BY data_timestamp)
    QUALIFY opens IS NOT NULL
), members AS (
    FROM spans SEMI JOIN (FROM listings WHERE is_vn30) USING (symbol)
), products AS (
    SELECT a.symbol, trade_date, sum(a.move * b.move) AS total
    FROM spans a JOIN members b USING (trade_date)
    WHERE a.opens < b.closes AND b.opens < a.closes
    GROUP BY ALL
), days AS (
    SELECT symbol, trade_date, intervals, realized_variance, coalesce(total, 0) / n AS market_covariance
    FROM (
        SELECT symbol, trade_date, count(*) AS intervals, sum(move * move) AS realized_variance FROM spans GROUP BY ALL
    )
    LEFT JOIN products USING (symbol, trade_date)
    LEFT JOIN (SELECT trade_date, count(DISTINCT symbol) AS n FROM members GROUP BY ALL) USING (trade_date)
)
SELECT days.*, if(variance > 1e-12, market_covariance / variance, NULL) AS beta,
       if(variance > 1e-12 AND realized_variance > 1e-12,
          market_covariance / sqrt(variance * realized_variance), NULL) AS correlation
FROM days
LEFT JOIN (
    SELECT trade_date, avg(market_covariance) AS variance FROM days SEMI JOIN members USING (symbol) GROUP BY ALL
) USING (trade_date)
