-- uses: bar_elements
SELECT source, payload_id, item_index, symbol, bar_time,
       open_price, high_price, low_price, close_price, volume, value
FROM (
    SELECT *, CASE
        WHEN source = 'VNDirect' THEN TRY_CAST(item ->> 'date' AS TIMESTAMP)
        WHEN source = 'SSI' THEN try_strptime(item ->> 'tradingDate', ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S'])
        WHEN (item ->> 'tradingDate') ~ '^\d+$' THEN make_timestamp((item ->> 'tradingDate')::BIGINT * 1000000)
        ELSE TRY_CAST(item ->> 'tradingDate' AS TIMESTAMP) END AS bar_time
    FROM bar_elements
    WHERE CASE source
        WHEN 'VNDirect' THEN json_extract(content, 'code')::VARCHAR = '"200"'
            AND list_has_all(known_keys, ['date', 'open', 'high', 'low', 'close', 'volume'])
        WHEN 'SSI' THEN json_extract(content, 'status')::VARCHAR = '200'
        WHEN 'TCBS' THEN list_has_all(known_keys, ['tradingDate', 'open', 'high', 'low', 'close', 'volume']) END
)
WHERE bar_time IS NOT NULL
QUALIFY priced AND (source = 'VNDirect' OR item_index = min(item_index) OVER (PARTITION BY payload_id, bar_time))
