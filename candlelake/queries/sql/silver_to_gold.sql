-- uses: clean_bars
WITH one_year AS (
    SELECT symbol, trade_date, close, volume, close - lag(close) OVER series AS change,
           close / lag(close) OVER series - 1 AS returns_1d,
           close / lag(close, 21) OVER series - 1 AS returns_21d,
           close / lag(close, 252) OVER series - 1 AS returns_252d,
           avg(close) OVER (series ROWS 19 PRECEDING) AS sma_20,
           avg(close) OVER (series ROWS 199 PRECEDING) AS sma_200,
           avg(close) OVER (series ROWS 11 PRECEDING) - avg(close) OVER (series ROWS 25 PRECEDING) AS macd
    FROM clean_bars
    WHERE trade_date >= (SELECT max(trade_date) - 365 FROM clean_bars)
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT * EXCLUDE (volume, change), avg(macd) OVER (bars ROWS 8 PRECEDING) AS macd_signal,
       100 - 100 / (1 + coalesce(sum(greatest(change, 0)) OVER (bars ROWS 13 PRECEDING)
                                 / nullif(sum(greatest(-change, 0)) OVER (bars ROWS 13 PRECEDING), 0), 100))
           AS rsi_14,
       stddev_samp(returns_1d) OVER (bars ROWS 29 PRECEDING) * sqrt(252) AS volatility_30d,
       (sum(coalesce(sign(change), 0) * volume) OVER bars)::DOUBLE AS on_balance_volume
FROM one_year
WINDOW bars AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY trade_date = max(trade_date) OVER ()
