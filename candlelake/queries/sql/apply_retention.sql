-- uses: row_dates
SELECT table_name,
       CASE WHEN DATE '2025-01-01' - data_date > expiry_age THEN 'expired'
            WHEN DATE '2025-01-01' - data_date > cold_age THEN 'cold' ELSE 'hot' END AS tier,
       count(*) AS row_count, min(data_date) AS first_date, max(data_date) AS last_date
FROM row_dates
GROUP BY ALL
