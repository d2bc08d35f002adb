-- uses: clean_points
SELECT (row_number() OVER (ORDER BY count(*) DESC, symbol))::INT AS place, symbol, count(*) AS record_count
FROM clean_points
GROUP BY symbol
QUALIFY place <= 10
