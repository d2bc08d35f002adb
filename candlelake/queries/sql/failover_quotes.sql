-- uses: stream_socket_ticks, normalize_quotes
SELECT request_id, payload_id, source, prices.symbol, received_at, close_price, volume
FROM (FROM stream_socket_ticks UNION ALL FROM normalize_quotes) prices JOIN feed_payloads USING (payload_id)
QUALIFY rank() OVER (PARTITION BY request_id ORDER BY source <> 'SSI') = 1
