-- uses: clean_bars
SELECT *, avg(macd) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 8 PRECEDING) AS macd_signal,
       macd - macd_signal AS macd_histogram
FROM (
    SELECT symbol, trade_date, avg(close) OVER (bars ROWS 4 PRECEDING) AS sma_5,
           avg(close) OVER (bars ROWS 9 PRECEDING) AS sma_10, avg(close) OVER (bars ROWS 19 PRECEDING) AS sma_20,
           avg(close) OVER (bars ROWS 49 PRECEDING) AS sma_50,
           avg(close) OVER (bars ROWS 199 PRECEDING) AS sma_200,
           avg(close) OVER (bars ROWS 11 PRECEDING) AS ema_12,
           avg(close) OVER (bars ROWS 25 PRECEDING) AS ema_26, ema_12 - ema_26 AS macd
    FROM clean_bars
    WINDOW bars AS (PARTITION BY symbol ORDER BY bar)
)
