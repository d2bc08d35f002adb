-- uses: accepted_silver, share_counts
WITH days AS (
    SELECT symbol, data_timestamp::DATE AS trade_date, arg_min(close, data_timestamp) AS open, max(close) AS high,
           min(close) AS low, arg_max(close, data_timestamp) AS close, sum(volume)::BIGINT AS volume,
           avg((0.4 + 0.4 * if(inaccurate, 0.5, 1) + 0.2 * trust)::DOUBLE) AS quality_score
    FROM accepted_silver
    GROUP BY symbol, trade_date
), bars AS (
    SELECT days.*, coalesce(sector, 'Other') AS peers, coalesce(is_vn30, false) AS member,
           close * coalesce(shares, 1000000) AS market_cap,
           close / lag(close) OVER past - 1 AS returns_1d, close / lag(close, 21) OVER past - 1 AS returns_21d
    FROM days LEFT JOIN listings USING (symbol) LEFT JOIN share_counts USING (symbol)
    WINDOW past AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, open, high, low, close, volume, quality_score, returns_1d, returns_21d,
       stddev_samp(returns_1d) OVER (past ROWS 29 PRECEDING) * sqrt(252) AS volatility_30d,
       nullif(regr_slope(returns_1d, market) OVER (past ROWS 59 PRECEDING), 'NaN') AS beta_60d,
       nullif(regr_slope(returns_1d, market) OVER (past ROWS 251 PRECEDING), 'NaN') AS beta_252d,
       nullif(corr(returns_1d, market) OVER (past ROWS 29 PRECEDING), 'NaN') AS vn_index_correlation_30d,
       (1 + returns_21d) / (1 + avg(returns_21d) OVER (PARTITION BY peers, trade_date)) AS sector_relative_strength,
       market_cap, if(member, market_cap / sum(market_cap) OVER (PARTITION BY trade_date, member), 0) AS vn30_weight
FROM bars
LEFT JOIN (SELECT trade_date, avg(returns_1d) AS market FROM bars WHERE member GROUP BY ALL) USING (trade_date)
WINDOW past AS (PARTITION BY symbol ORDER BY trade_date)
