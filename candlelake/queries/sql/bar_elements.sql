-- uses: responses
-- Every element of every history response with its numbers read, and the keys that the response has.
SELECT source, payload_id, content, item, (position - 1)::INT AS item_index, symbol,
       TRY_CAST(item ->> 'open' AS DOUBLE) AS open_price, TRY_CAST(item ->> 'high' AS DOUBLE) AS high_price,
       TRY_CAST(item ->> 'low' AS DOUBLE) AS low_price, TRY_CAST(item ->> 'close' AS DOUBLE) AS close_price,
       coalesce(trunc(TRY_CAST(item ->> 'volume' AS DOUBLE)), 0)::BIGINT AS volume,
       TRY_CAST(item ->> 'value' AS DOUBLE) AS value,
       open_price + high_price + low_price + close_price IS NOT NULL AS priced,
       list_distinct(flatten(list(DISTINCT json_keys(item)) OVER (PARTITION BY payload_id))) AS known_keys
FROM (
    SELECT *, unnest(json_extract(data, '$[*]')) AS item,
           generate_subscripts(json_extract(data, '$[*]'), 1) AS position
    FROM responses
    WHERE endpoint = 'bars' AND data_type = 'ARRAY'
)
