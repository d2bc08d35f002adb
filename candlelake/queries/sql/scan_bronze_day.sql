-- uses: bronze_records
SELECT point_id AS sequence_id, source, symbol, data_timestamp, trading_session,
       open_price, high_price, low_price, close_price, volume, value
FROM bronze_records
WHERE point_id IN (SELECT point_id FROM market_points WHERE is_valid)
QUALIFY data_timestamp::DATE = max(data_timestamp::DATE) OVER ()
