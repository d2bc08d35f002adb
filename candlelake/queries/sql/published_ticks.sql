-- uses: landed_points
-- What a reader gets back from the published points, without the payload's text.
SELECT row_number() OVER (ORDER BY data_timestamp, point_id) AS sequence_id, 'vn-market-ticks' AS topic,
       symbol AS message_key, coalesce(source, 'unknown') AS source, data_timestamp AS event_time,
       close_price, volume, value
FROM landed_points
WHERE symbol IS NOT NULL AND data_timestamp IS NOT NULL
  AND open_price + high_price + low_price + close_price + volume IS NOT NULL
