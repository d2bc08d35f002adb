-- uses: moving_averages_macd, volume_indicators
SELECT symbol, trade_date, 'BUY' AS signal_type, close, sma_50, volume_ratio
FROM clean_bars
JOIN moving_averages_macd USING (symbol, trade_date)
JOIN volume_indicators USING (symbol, trade_date)
WHERE round(close / sma_50, 12) > 1.05 AND volume_ratio > 2
