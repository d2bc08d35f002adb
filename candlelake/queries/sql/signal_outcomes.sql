-- uses: clean_points
SELECT strategy_name, signal_type, count(*) AS signals, count(gain) AS evaluated,
       count(*) FILTER (gain > 0) AS wins, wins / nullif(evaluated, 0) AS win_rate, avg(gain) AS mean_return
FROM (
    SELECT *, if(signal_type = 'BUY', 1, -1) * ((
        SELECT arg_max(close_price, data_timestamp) FROM clean_points p
        WHERE p.symbol = s.symbol AND data_timestamp > signal_time AND data_timestamp <= expires_at
    ) / market_price - 1) AS gain
    FROM trading_signals s
    WHERE signal_type IN ('BUY', 'SELL') AND strategy_name IS NOT NULL AND symbol IS NOT NULL
      AND signal_time IS NOT NULL AND expires_at IS NOT NULL AND market_price > 0
)
GROUP BY strategy_name, signal_type
