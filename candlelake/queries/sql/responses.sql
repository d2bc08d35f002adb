-- The vendor responses that are one whole JSON object, with the symbol in upper case.
SELECT * REPLACE (upper(symbol) AS symbol), json_extract(content, 'data') AS data,
       json_type(content, 'data') AS data_type
FROM (SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS content FROM feed_payloads)
WHERE json_type(content) = 'OBJECT'
