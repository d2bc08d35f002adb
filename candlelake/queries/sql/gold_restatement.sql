-- uses: clean_points, share_counts
-- One backfill from all that was delivered.
WITH days AS (
    SELECT symbol, data_timestamp::DATE AS trade_date, arg_max(close_price, data_timestamp) AS close,
           sum(volume)::BIGINT AS volume
    FROM clean_points
    GROUP BY symbol, trade_date
), bars AS (
    SELECT days.*, coalesce(sector, 'Other') AS peers, coalesce(is_vn30, false) AS member,
           close * coalesce(shares, 1000000) AS market_cap,
           close / lag(close) OVER past - 1 AS returns_1d, close / lag(close, 21) OVER past - 1 AS returns_21d
    FROM days LEFT JOIN listings USING (symbol) LEFT JOIN share_counts USING (symbol)
    WINDOW past AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, close, volume, returns_1d, returns_21d, avg(close) OVER (past ROWS 19 PRECEDING) AS sma_20,
       (sum(coalesce(sign(returns_1d), 0) * volume) OVER past)::DOUBLE AS on_balance_volume,
       nullif(regr_slope(returns_1d, market) OVER (past ROWS 59 PRECEDING), 'NaN') AS beta_60d,
       (1 + returns_21d) / (1 + avg(returns_21d) OVER (PARTITION BY peers, trade_date)) AS sector_relative_strength,
       market_cap, if(member, market_cap / sum(market_cap) OVER (PARTITION BY trade_date, member), 0) AS vn30_weight
FROM bars
LEFT JOIN (SELECT trade_date, avg(returns_1d) AS market FROM bars WHERE member GROUP BY ALL) USING (trade_date)
WINDOW past AS (PARTITION BY symbol ORDER BY trade_date)
