-- uses: adjust_prices
WITH scored AS (
    SELECT symbol, trade_date, coalesce(sector, 'Other') AS sector, adj_close,
           round(adj_close / lag(adj_close, 126) OVER (PARTITION BY symbol ORDER BY trade_date), 9) AS score
    FROM adjust_prices LEFT JOIN listings USING (symbol)
), dates AS (
    SELECT *, lead(trade_date) OVER (ORDER BY trade_date) AS next_date
    FROM (SELECT max(trade_date) AS trade_date FROM scored GROUP BY date_trunc('month', scored.trade_date))
), picks AS (
    SELECT *, row_number() OVER (PARTITION BY trade_date, sector ORDER BY score DESC, symbol) AS place,
           count(*) OVER (PARTITION BY trade_date, sector) AS n
    FROM scored JOIN dates USING (trade_date)
    WHERE score IS NOT NULL
    QUALIFY place <= n // 3 OR place > n - n // 3
), held AS (
    SELECT p.*, if(place <= n // 3, 1, -1) / count(*) OVER (PARTITION BY p.trade_date) AS weight,
           s.adj_close / p.adj_close - 1 AS move
    FROM picks p ASOF JOIN scored s ON p.symbol = s.symbol AND coalesce(next_date, p.trade_date) >= s.trade_date
)
SELECT trade_date AS rebalance_date, symbol, sector, coalesce(held.weight, 0) AS weight,
       coalesce(held.weight * move, 0) AS gross_return,
       0.0025 * abs(coalesce(held.weight, 0) - coalesce(former, 0)) AS cost
FROM held
FULL JOIN (SELECT next_date AS trade_date, symbol, sector, weight AS former FROM held WHERE next_date IS NOT NULL)
USING (trade_date, symbol, sector)
