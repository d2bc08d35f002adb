-- uses: response_numbers
SELECT payload_id, symbol, received_at AS quote_time, numbers[1] AS open_price, numbers[2] AS high_price,
       numbers[3] AS low_price, numbers[4] AS close_price, trunc(numbers[5])::BIGINT AS volume,
       numbers[6] AS value
FROM response_numbers
WHERE source = 'TCBS' AND endpoint = 'quote' AND len(json_keys(data)) > 0 AND list_count(numbers) = 6
