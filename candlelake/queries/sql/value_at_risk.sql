SELECT strategy_name, position_date, count(pnl) AS observations, quantile_cont(pnl, 0.05) AS var_5pct,
       quantile_cont(pnl, 0.01) AS var_1pct, avg(pnl) AS mean_pnl, stddev_samp(pnl) AS volatility
FROM (SELECT *, nullif(daily_pnl, 'NaN') AS pnl FROM portfolio_positions)
WHERE position_date >= (SELECT max(position_date) - 252 FROM portfolio_positions)
GROUP BY ALL
