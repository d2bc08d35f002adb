-- uses: upsert_daily_prices
SELECT * EXCLUDE (merge_action),
       if(merge_action = 'kept', TIMESTAMP '2025-01-06 00:00:00', TIMESTAMP '2025-01-06 01:00:00') AS updated_at
FROM upsert_daily_prices
