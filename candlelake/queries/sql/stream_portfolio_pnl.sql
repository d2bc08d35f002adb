-- uses: timed_ticks
WITH held AS (
    SELECT * REPLACE (nullif(market_price, 'NaN') AS market_price, nullif(capital, 'NaN') AS capital)
    FROM portfolio_positions
    WHERE position_date < DATE '2024-12-31'
    QUALIFY position_date = max(position_date) OVER (PARTITION BY portfolio_id)
), marked AS (
    SELECT held.*, t.close_price, coalesce(t.close_price, market_price) AS price,
           quantity * (price - market_price) AS profit
    FROM held LEFT JOIN (FROM timed_ticks QUALIFY tick = max(tick) OVER (PARTITION BY symbol)) t
        ON t.symbol = held.symbol AND event_time::DATE > position_date
), exceeded AS (
    SELECT portfolio_id
    FROM marked p LEFT JOIN listings USING (symbol)
    JOIN position_limits l ON (l.symbol IS NULL OR l.symbol = p.symbol)
                          AND (l.strategy_name IS NULL OR l.strategy_name = p.strategy_name)
    WHERE is_active
    GROUP BY limit_id, portfolio_id, limit_value, limit_percentage,
             CASE position_type WHEN 'SYMBOL' THEN p.symbol WHEN 'SECTOR' THEN coalesce(sector, 'Other') END
    HAVING sum(coalesce(if(limit_type = 'MAX_LOSS', -profit, abs(quantity) * price), 0))
         > least(limit_value, max(capital)::DECIMAL(24, 4) * limit_percentage * 0.01)::DOUBLE
)
SELECT portfolio_id, position_date AS as_of, count(*) AS lots, count(close_price) AS live_lots,
       coalesce(sum(quantity * price), 0) AS market_value, coalesce(sum(abs(quantity) * price), 0) AS gross_exposure,
       coalesce(sum(profit), 0) AS live_pnl,
       (SELECT count(*) FROM exceeded WHERE exceeded.portfolio_id = marked.portfolio_id) AS breaches
FROM marked
GROUP BY portfolio_id, position_date
