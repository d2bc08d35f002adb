-- uses: adjust_prices, mean_reversion_signals, breakout_signals, moving_averages_macd
WITH positions AS (
    SELECT 'mean_reversion' AS strategy_name, symbol, trade_date, held_position AS held FROM mean_reversion_signals
    UNION ALL
    SELECT 'breakout', symbol, trade_date, coalesce(
        max(if(s.signal_type IS NOT NULL, bar, NULL)) OVER past
            >= coalesce(max(if(m.sma_50 - b.close > 1e-9, bar, NULL)) OVER past, 0), false)::INTEGER
    FROM clean_bars b JOIN moving_averages_macd m USING (symbol, trade_date)
    LEFT JOIN breakout_signals s USING (symbol, trade_date)
    WINDOW past AS (PARTITION BY symbol ORDER BY bar)
), returns AS (
    SELECT *, lag(held, 1, 0) OVER run AS before, lead(held) OVER run IS NULL AS is_last,
           greatest(-1, before * coalesce(adj_close / lag(adj_close) OVER run - 1, 0) - 0.0025 * abs(held - before))
               AS net
    FROM positions JOIN adjust_prices USING (symbol, trade_date)
    WINDOW run AS (PARTITION BY strategy_name, symbol ORDER BY trade_date)
), curve AS (
    SELECT *, max(equity) OVER (PARTITION BY strategy_name, symbol ORDER BY trade_date) AS peak
    FROM (SELECT *, product(1 + net) OVER (PARTITION BY strategy_name, symbol ORDER BY trade_date) AS equity
          FROM returns)
), entries AS (
    SELECT strategy_name, symbol, trade_date, held * (
        lead(adj_close, 1, adj_close) OVER (PARTITION BY strategy_name, symbol ORDER BY trade_date) / adj_close - 1
    ) AS gain
    FROM returns
    WHERE held <> before OR is_last
    QUALIFY held <> before AND held <> 0
)
SELECT strategy_name, symbol, product(1 + net) - 1 AS total_return, min(equity / greatest(peak, 1) - 1) AS max_drawdown,
       sqrt(252) * avg(net) / nullif(stddev_samp(net), 0) AS sharpe_ratio,
       count(gain) AS trades, count(*) FILTER (gain > 0.005 + 1e-9) AS winning_trades
FROM curve LEFT JOIN entries USING (strategy_name, symbol, trade_date)
GROUP BY strategy_name, symbol
