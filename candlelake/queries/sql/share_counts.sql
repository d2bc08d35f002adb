-- uses: responses
SELECT symbol, TRY_CAST(data ->> 'sharesOutstanding' AS DOUBLE) AS shares
FROM responses
WHERE source = 'TCBS' AND endpoint = 'company' AND shares > 0
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY received_at DESC, payload_id DESC) = 1
