-- uses: clean_bars
SELECT * EXCLUDE (closes),
       CASE WHEN volatility_30d < 0.2 THEN 1 WHEN volatility_30d < 0.4 THEN 0.8
            WHEN volatility_30d < 0.6 THEN 0.6 ELSE 0.3 END::DOUBLE AS volatility_score,
       coalesce(returns_63d / nullif(volatility_60d, 0), 0) AS sharpe_ratio_60d,
       list_min(list_transform(closes, lambda price, i: price / list_max(closes[:i]) - 1)) AS max_drawdown_60d
FROM (
    SELECT symbol, trade_date, move AS returns_1d, close / lag(close, 5) OVER past - 1 AS returns_5d, returns_21d,
           close / lag(close, 63) OVER past - 1 AS returns_63d,
           close / lag(close, 252) OVER past - 1 AS returns_252d,
           stddev_samp(move) OVER (past ROWS 9 PRECEDING) * sqrt(252) AS volatility_10d,
           stddev_samp(move) OVER (past ROWS 29 PRECEDING) * sqrt(252) AS volatility_30d,
           stddev_samp(move) OVER (past ROWS 59 PRECEDING) * sqrt(252) AS volatility_60d,
           list(close) OVER (past ROWS 59 PRECEDING) AS closes
    FROM clean_bars
    WINDOW past AS (PARTITION BY symbol ORDER BY bar)
)
