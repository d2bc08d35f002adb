-- uses: landed_points
-- The latest usable report of each symbol and time, repaired and scored.
SELECT *, if(open_price BETWEEN low_price AND high_price, 1, 0.5)::DOUBLE AS accuracy,
       CASE WHEN source IN ('SSI', 'VNDirect') THEN 1 WHEN source = 'TCBS' THEN 0.9 ELSE 0.7 END::DOUBLE
           AS reliability
FROM (
    SELECT * REPLACE (
        if(open_price > 0, open_price, close_price) AS open_price,
        if(high_price > close_price, high_price, close_price) AS high_price,
        if(low_price > 0 AND low_price < close_price, low_price, close_price) AS low_price,
        if(volume > 0, volume, 0) AS volume
    )
    FROM landed_points
    WHERE is_valid AND symbol IS NOT NULL AND data_timestamp IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, data_timestamp ORDER BY ingestion_timestamp DESC, point_id DESC
    ) = 1
)
