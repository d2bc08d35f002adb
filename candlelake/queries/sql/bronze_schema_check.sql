-- uses: landed_points
SELECT concat_ws(',', if(source IS NULL, 'source', NULL), if(data_timestamp IS NULL, 'data_timestamp', NULL),
                 if(symbol IS NULL, 'symbol', NULL), if(close_price IS NULL, 'close_price', NULL),
                 if(data_timestamp IS NULL, 'year,month,day', NULL)) AS missing_fields,
       missing_fields = '' AS accepted, count(*) AS records
FROM landed_points
GROUP BY missing_fields
