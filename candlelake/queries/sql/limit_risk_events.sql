-- uses: limit_breaches
SELECT concat_ws('/', 'limit', limit_id, portfolio_id, position_date, scope) AS event_id,
       position_date || ' 15:00:00' AS event_time,
       if(b.limit_type = 'MAX_LOSS', 'DRAWDOWN_ALERT', 'POSITION_LIMIT_BREACH') AS event_type,
       CASE WHEN current_value > 2 * threshold_value THEN 'CRITICAL'
            WHEN current_value > 1.5 * threshold_value THEN 'HIGH'
            WHEN current_value > 1.25 * threshold_value THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       if(position_type = 'SYMBOL', scope, symbol) AS symbol, portfolio_id::VARCHAR AS portfolio,
       strategy_name AS strategy, b.limit_type AS risk_metric, current_value, threshold_value, breach_magnitude,
       true AS action_required, 'Limit ' || limit_id || ' exceeded by ' || scope AS description,
       false AS is_resolved
FROM limit_breaches b JOIN position_limits USING (limit_id)
