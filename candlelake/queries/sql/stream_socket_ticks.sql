-- uses: response_numbers
SELECT payload_id, data ->> 'sym' AS symbol, received_at AS tick_time, numbers[1] AS open_price,
       numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS close_price,
       trunc(numbers[5])::BIGINT AS volume, numbers[6] AS value
FROM response_numbers
WHERE source = 'SSI' AND endpoint = 'socket' AND (content ->> 'channel') = 'securities'
  AND list_count(numbers) = 6 AND (data ->> 'sym') IN (SELECT symbol FROM listings)
