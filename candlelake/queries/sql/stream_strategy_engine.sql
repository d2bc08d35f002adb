-- uses: stream_minute_bars
WITH bars AS (
    SELECT symbol, window_start, close_price, list(close_price) OVER past AS closes,
           coalesce(close_price - lag(close_price) OVER past, 0) AS change
    FROM stream_minute_bars
    WHERE timeframe = '1 minute'
    WINDOW past AS (PARTITION BY symbol ORDER BY window_start)
), measured AS (
    SELECT symbol, window_start, close_price,
           list_reduce(closes, lambda mean, price: mean + 2 / 13 * (price - mean)) AS ema_12,
           list_reduce(closes, lambda mean, price: mean + 2 / 27 * (price - mean)) AS ema_26,
           100 - 100 / (1 + coalesce(
               sum(greatest(change, 0)) OVER recent / nullif(sum(greatest(-change, 0)) OVER recent, 0), 100
           )) AS rsi_14,
           ema_12 - ema_26 > 1e-9 * close_price AS bullish
    FROM bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY window_start ROWS 13 PRECEDING)
)
SELECT * EXCLUDE (bullish),
       if(bullish = lag(bullish, 1, false) OVER (PARTITION BY symbol ORDER BY window_start), 'HOLD',
          if(bullish, 'BUY', 'SELL')) AS action
FROM measured
