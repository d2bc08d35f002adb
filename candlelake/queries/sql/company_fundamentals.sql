-- uses: responses
WITH latest AS (
    SELECT symbol, endpoint, data
    FROM responses
    WHERE source = 'TCBS' AND symbol IS NOT NULL AND data_type = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY symbol, endpoint ORDER BY received_at DESC, payload_id DESC) = 1
)
SELECT symbol, c.data ->> 'companyName' AS company_name, c.data ->> 'industry' AS industry,
       c.data ->> 'sector' AS sector,
       if(NOT json_exists(c.data, 'exchange'), 'HOSE', c.data ->> 'exchange') AS exchange,
       TRY_CAST(c.data ->> 'marketCap' AS DOUBLE) AS market_cap,
       trunc(TRY_CAST(c.data ->> 'sharesOutstanding' AS DOUBLE))::BIGINT AS shares_outstanding,
       TRY_CAST(r.data ->> 'pe' AS DOUBLE) AS pe_ratio, TRY_CAST(r.data ->> 'pb' AS DOUBLE) AS pb_ratio,
       TRY_CAST(r.data ->> 'roe' AS DOUBLE) AS roe, TRY_CAST(r.data ->> 'roa' AS DOUBLE) AS roa,
       TRY_CAST(r.data ->> 'debtToEquity' AS DOUBLE) AS debt_to_equity,
       TRY_CAST(r.data ->> 'currentRatio' AS DOUBLE) AS current_ratio,
       TRY_CAST(r.data ->> 'quickRatio' AS DOUBLE) AS quick_ratio
FROM (FROM latest WHERE endpoint = 'company') c FULL JOIN (FROM latest WHERE endpoint = 'ratios') r USING (symbol)
