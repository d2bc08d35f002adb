-- uses: response_numbers
SELECT *, row_number() OVER (PARTITION BY source, index_name ORDER BY received_at DESC, payload_id DESC) = 1
    AS is_latest
FROM (
    SELECT payload_id, source, symbol AS index_name, received_at, numbers[1] AS index_level,
           numbers[2] AS index_change, numbers[3] AS change_percent, trunc(numbers[4])::BIGINT AS volume,
           NULL::DOUBLE AS traded_value
    FROM response_numbers
    WHERE source = 'TCBS' AND endpoint = 'index' AND list_count(numbers) = 4
    UNION ALL
    SELECT payload_id, source, symbol, received_at, TRY_CAST(data ->> 'indexValue' AS DOUBLE),
           TRY_CAST(data ->> 'change' AS DOUBLE), TRY_CAST(data ->> 'changePercent' AS DOUBLE),
           trunc(TRY_CAST(data ->> 'totalVolume' AS DOUBLE))::BIGINT, TRY_CAST(data ->> 'totalValue' AS DOUBLE)
    FROM response_numbers
    WHERE source = 'VNDirect' AND endpoint = 'index' AND json_extract(content, 'code')::VARCHAR = '"200"'
)
WHERE index_name IS NOT NULL
