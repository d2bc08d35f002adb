-- uses: ingest_bronze
-- The silver rows of the batches that pass the quality gate.
SELECT symbol, data_timestamp, close_price AS close, greatest(volume, 0) AS volume,
       open_price > greatest(high_price, close_price)
           OR open_price > 0 AND open_price < least(if(low_price > 0, low_price, NULL), close_price)
           AS inaccurate,
       CASE WHEN source IN ('SSI', 'VNDirect') THEN 1 WHEN source = 'TCBS' THEN 0.9 ELSE 0.7 END AS trust
FROM landed_points
WHERE batch_id IN (SELECT batch_id FROM ingest_bronze WHERE accepted)
  AND is_valid AND symbol IS NOT NULL AND data_timestamp IS NOT NULL AND close_price > 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, data_timestamp ORDER BY ingestion_timestamp DESC, point_id DESC
) = 1
