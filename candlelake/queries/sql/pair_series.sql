-- uses: clean_bars
-- The log closes of every two symbols of an industry on their common dates.
WITH peers AS (SELECT symbol, industry, trade_date, ln(close) AS price FROM clean_bars JOIN listings USING (symbol))
SELECT one.symbol AS symbol_a, other.symbol AS symbol_b, trade_date, one.price AS a, other.price AS b
FROM peers one JOIN peers other USING (industry, trade_date)
WHERE one.symbol < other.symbol
