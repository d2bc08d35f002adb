SELECT strategy_name, sector, pnl_month, count(*) AS lots, count(DISTINCT portfolio_id) AS portfolios,
       coalesce(sum(pnl) FILTER (pnl > 0), 0) AS gross_profit,
       coalesce(sum(pnl) FILTER (pnl < 0), 0) AS gross_loss, coalesce(sum(pnl), 0) AS total_pnl,
       gross_profit / nullif(abs(gross_loss), 0) AS profit_factor
FROM (
    SELECT coalesce(strategy_name, 'unknown') AS strategy_name, coalesce(sector, 'Other') AS sector,
           date_trunc('month', position_date)::DATE AS pnl_month, portfolio_id, nullif(daily_pnl, 'NaN') AS pnl
    FROM portfolio_positions LEFT JOIN listings USING (symbol)
)
GROUP BY CUBE (strategy_name, sector, pnl_month)
