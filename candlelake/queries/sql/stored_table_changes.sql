-- uses: bucketed_upsert
WITH loaded AS (
    SELECT * EXCLUDE (data_quality_score), TIMESTAMP '2025-01-06 00:00:00' AS updated_at FROM daily_prices
), corrected AS (
    FROM bucketed_upsert WHERE (high_price < low_price) IS NOT TRUE
    UNION ALL
    SELECT symbol, trade_date, open_price, low_price, high_price, close_price, volume, value, data_source,
           TIMESTAMP '2025-01-06 02:00:00'
    FROM bucketed_upsert WHERE high_price < low_price
), versions AS (
    SELECT unnest([0, 4])::BIGINT AS commit_version, * FROM loaded
    UNION ALL SELECT 1, * FROM bucketed_upsert
    UNION ALL SELECT 2, * FROM corrected
    UNION ALL SELECT 3, * FROM corrected WHERE (close_price <= 0) IS NOT TRUE
), earlier AS (
    SELECT * REPLACE (commit_version + 1 AS commit_version) FROM versions
), changes AS (
    SELECT ['insert', 'update_postimage'] AS names, * FROM (FROM versions EXCEPT ALL FROM earlier)
    UNION ALL SELECT ['delete', 'update_preimage'], * FROM (FROM earlier EXCEPT ALL FROM versions)
)
SELECT commit_version,
       names[greatest(count(trade_date) OVER (PARTITION BY commit_version, symbol, trade_date), 1)] AS change_type,
       * EXCLUDE (commit_version, names)
FROM changes
WHERE commit_version BETWEEN 1 AND 4
