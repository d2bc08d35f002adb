SELECT * REPLACE (low_price AS high_price, high_price AS low_price, 0.50 AS data_quality_score)
FROM daily_prices d
WHERE d.high_price < d.low_price
UNION ALL
SELECT * FROM daily_prices WHERE (high_price < low_price) IS NOT TRUE
