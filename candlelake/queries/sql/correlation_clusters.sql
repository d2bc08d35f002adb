-- uses: clean_bars
WITH RECURSIVE moves AS (
    SELECT symbol, sector, trade_date, move FROM clean_bars JOIN listings USING (symbol) WHERE bar > 1
), edges AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS neighbour
    FROM moves a JOIN moves b USING (sector, trade_date)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 60 AND nullif(corr(a.move, b.move), 'NaN') >= 0.8
), reach AS (
    SELECT symbol, symbol AS reached FROM listings
    UNION
    SELECT reach.symbol, neighbour FROM reach JOIN edges ON reached = edges.symbol
)
SELECT symbol, min(reached) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM edges WHERE edges.symbol = reach.symbol) AS links
FROM reach
GROUP BY symbol
