-- uses: clean_bars
WITH lots AS (
    SELECT portfolio_id, position_date AS as_of, symbol, quantity * market_price AS worth
    FROM portfolio_positions
    QUALIFY position_date = max(position_date) OVER (PARTITION BY portfolio_id)
), profits AS (
    SELECT portfolio_id, as_of, trade_date, coalesce(sum(worth * move), 0) AS profit
    FROM lots
    LEFT JOIN (SELECT DISTINCT trade_date FROM clean_bars) ON trade_date <= as_of
    LEFT JOIN clean_bars USING (symbol, trade_date)
    GROUP BY portfolio_id, as_of, trade_date
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY trade_date DESC) <= 252
)
SELECT portfolio_id, as_of, count(trade_date) AS scenarios,
       if(scenarios > 0, quantile_cont(profit, 0.05), NULL) AS var_5pct,
       list_avg(list(profit ORDER BY profit)[:(scenarios + 19) // 20]) AS expected_shortfall
FROM profits
GROUP BY portfolio_id, as_of
