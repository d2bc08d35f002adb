-- uses: clean_bars
-- All pairs of candidates, each compared in full.
WITH recent AS (
    SELECT symbol, trade_date, move
    FROM clean_bars
    WHERE trade_date IN (SELECT DISTINCT trade_date FROM clean_bars ORDER BY trade_date DESC LIMIT 60)
    WINDOW series AS (PARTITION BY symbol)
    QUALIFY count(move) OVER series = 60 AND max(move) OVER series - min(move) OVER series >= 1e-9
), candidates AS (
    SELECT recent.*, industry FROM recent LEFT JOIN listings USING (symbol)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, corr(a.move, b.move) AS correlation,
       (a.industry = b.industry) IS TRUE AS same_industry
FROM candidates a JOIN candidates b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY ALL
HAVING correlation >= 0.8 - 1e-9
