-- uses: landed_points
-- The points as bronze records, without their raw JSON.
SELECT point_id, coalesce(source, 'unknown') AS source, symbol, coalesce(exchange, 'HOSE') AS exchange,
       data_timestamp, open_price, high_price, low_price, close_price, volume, value,
       CASE WHEN data_timestamp IS NULL THEN NULL
            WHEN data_timestamp::TIME BETWEEN '09:00:00' AND '11:30:00' THEN 'MORNING'
            WHEN data_timestamp::TIME BETWEEN '14:45:00' AND '15:00:00' THEN 'ATC'
            WHEN data_timestamp::TIME BETWEEN '13:00:00' AND '15:00:00' THEN 'AFTERNOON'
            ELSE 'AFTER_HOURS' END AS trading_session,
       year(data_timestamp)::INT AS year, month(data_timestamp)::INT AS month, day(data_timestamp)::INT AS day
FROM landed_points
