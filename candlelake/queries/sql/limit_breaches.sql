SELECT limit_id, portfolio_id, position_date,
       CASE position_type WHEN 'SYMBOL' THEN p.symbol WHEN 'SECTOR' THEN coalesce(sector, 'Other')
                          ELSE 'PORTFOLIO' END AS scope,
       limit_type,
       sum(coalesce(if(limit_type = 'MAX_LOSS', -daily_pnl, abs(quantity) * market_price), 0)) AS current_value,
       least(limit_value, max(capital)::DECIMAL(24, 4) * limit_percentage * 0.01)::DOUBLE AS threshold_value,
       current_value - threshold_value AS breach_magnitude
FROM portfolio_positions p
LEFT JOIN listings USING (symbol)
JOIN position_limits l ON (l.symbol IS NULL OR l.symbol = p.symbol)
                      AND (l.strategy_name IS NULL OR l.strategy_name = p.strategy_name)
WHERE is_active
GROUP BY limit_id, portfolio_id, position_date, scope, limit_type, limit_value, limit_percentage
HAVING current_value > threshold_value
