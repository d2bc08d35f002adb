-- uses: market_overview
SELECT 'vn-market-indices' AS topic, index_name AS message_key, 'index' AS message_type, source,
       received_at AS event_time, index_level AS close_price, volume
FROM market_overview
WHERE index_level IS NOT NULL AND volume IS NOT NULL
