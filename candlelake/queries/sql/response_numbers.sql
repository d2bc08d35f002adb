-- uses: responses
-- Live price and index responses with their numbers in order: 0 where absent and null where unreadable.
SELECT *, list_transform(
    CASE endpoint WHEN 'socket' THEN ['op', 'hp', 'lp', 'cp', 'vol', 'val']
                  WHEN 'quote' THEN ['open', 'high', 'low', 'close', 'volume', 'value']
                  ELSE ['close', 'change', 'changePercent', 'volume'] END,
    lambda key: if(json_exists(data, key), TRY_CAST(data ->> key AS DOUBLE), 0)
) AS numbers
FROM responses
WHERE endpoint IN ('socket', 'quote', 'index') AND data_type = 'OBJECT'
