-- uses: responses
WITH latest AS (
    SELECT symbol, json_extract(data, '$[*]') AS items
    FROM responses
    WHERE source = 'TCBS' AND endpoint = 'dividends' AND symbol IS NOT NULL AND data_type = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY received_at DESC, payload_id DESC) = 1
)
SELECT symbol, TRY_CAST(item ->> 'exDate' AS DATE) AS ex_date,
       TRY_CAST(item ->> 'recordDate' AS DATE) AS record_date,
       TRY_CAST(item ->> 'paymentDate' AS DATE) AS payment_date,
       TRY_CAST(item ->> 'cashDividend' AS DOUBLE) AS cash_dividend,
       TRY_CAST(item ->> 'stockDividend' AS DOUBLE) AS share_dividend
FROM (SELECT symbol, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM latest)
WHERE ex_date IS NOT NULL
QUALIFY position = min(position) OVER (PARTITION BY symbol, ex_date)
