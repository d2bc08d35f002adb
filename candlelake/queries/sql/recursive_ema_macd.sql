-- uses: clean_bars
SELECT *, list_reduce(list(macd) OVER (PARTITION BY symbol ORDER BY trade_date),
                      lambda mean, x: mean + (x - mean) * 2 / 10) AS macd_signal,
       macd - macd_signal AS macd_histogram
FROM (
    SELECT symbol, trade_date, list_reduce(closes, lambda mean, x: mean + (x - mean) * 2 / 13) AS ema_12,
           list_reduce(closes, lambda mean, x: mean + (x - mean) * 2 / 27) AS ema_26, ema_12 - ema_26 AS macd
    FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY bar) AS closes FROM clean_bars)
)
