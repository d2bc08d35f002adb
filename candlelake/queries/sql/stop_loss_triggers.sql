-- uses: clean_points
SELECT signal_id, s.symbol, signal_time, signal_type,
       CASE WHEN data_timestamp IS NULL THEN 'NONE'
            WHEN side * (close_price - stop_loss) <= 0 THEN 'STOP_LOSS' ELSE 'TAKE_PROFIT' END AS outcome,
       data_timestamp AS hit_time, close_price AS hit_price
FROM (
    SELECT *, row_number() OVER () AS signal, if(signal_type = 'BUY', 1, -1) AS side
    FROM trading_signals
    WHERE signal_type IN ('BUY', 'SELL') AND symbol IS NOT NULL
      AND signal_time IS NOT NULL AND expires_at IS NOT NULL
) s
LEFT JOIN clean_points p ON p.symbol = s.symbol AND data_timestamp > signal_time AND data_timestamp <= expires_at
    AND (side * (close_price - stop_loss) <= 0 OR side * (close_price - take_profit) >= 0)
QUALIFY row_number() OVER (PARTITION BY signal ORDER BY data_timestamp) = 1
