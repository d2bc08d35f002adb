-- uses: clean_points
SELECT symbol, data_timestamp, close_price,
       list_reduce(closes, lambda mean, x: mean + (x - mean) * 2 / 13) AS ema_12,
       list_reduce(closes, lambda mean, x: mean + (x - mean) * 2 / 27) AS ema_26
FROM (SELECT *, list(close_price) OVER (PARTITION BY symbol ORDER BY data_timestamp) AS closes FROM clean_points)
