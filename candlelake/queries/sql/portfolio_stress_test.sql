-- uses: clean_bars
WITH market AS (
    SELECT trade_date, avg(move) AS move, row_number() OVER (ORDER BY trade_date) AS day
    FROM clean_bars JOIN listings USING (symbol)
    WHERE is_vn30 AND clean_bars.move IS NOT NULL
    GROUP BY trade_date
), runs AS (
    SELECT horizon_days, a.trade_date AS start_date, max(b.trade_date) AS end_date,
           product(1 + b.move) - 1 AS market_shock
    FROM (SELECT *, unnest([1, 5, 21]) AS horizon_days FROM market) a
    JOIN market b ON b.day >= a.day AND b.day < a.day + horizon_days
    GROUP BY horizon_days, start_date
    HAVING count(*) = horizon_days
), scenarios AS (
    FROM (FROM runs QUALIFY market_shock - min(market_shock) OVER (PARTITION BY horizon_days) < 1e-9)
    QUALIFY start_date = min(start_date) OVER (PARTITION BY horizon_days)
), shocks AS (
    SELECT horizon_days, symbol, product(1 + move) - 1 AS shock
    FROM scenarios JOIN clean_bars ON trade_date BETWEEN start_date AND end_date
    GROUP BY ALL
), lots AS (
    SELECT *, quantity * nullif(market_price, 'nan') * coalesce(shock, market_shock) AS profit
    FROM (
        FROM portfolio_positions, scenarios QUALIFY position_date = max(position_date) OVER (PARTITION BY portfolio_id)
    )
    LEFT JOIN shocks USING (horizon_days, symbol)
    LEFT JOIN listings USING (symbol)
), broken AS (
    SELECT portfolio_id, horizon_days
    FROM lots p
    JOIN position_limits l ON (l.symbol IS NULL OR l.symbol = p.symbol)
                          AND (l.strategy_name IS NULL OR l.strategy_name = p.strategy_name)
    WHERE is_active AND limit_type = 'MAX_LOSS'
    GROUP BY portfolio_id, horizon_days, limit_id, limit_value, limit_percentage,
             CASE position_type WHEN 'SYMBOL' THEN p.symbol WHEN 'SECTOR' THEN coalesce(sector, 'Other') END
    HAVING -coalesce(sum(profit), 0) - least(limit_value, max(nullif(capital, 'nan')) * limit_percentage / 100) >= 0.001
)
SELECT portfolio_id, horizon_days, position_date AS as_of, start_date, end_date, market_shock,
       coalesce(sum(profit), 0) AS stress_pnl, count(*) FILTER (shock IS NULL) AS proxied_lots,
       coalesce(max(n), 0) AS loss_breaches
FROM lots LEFT JOIN (SELECT *, count(*) AS n FROM broken GROUP BY ALL) USING (portfolio_id, horizon_days)
GROUP BY ALL
