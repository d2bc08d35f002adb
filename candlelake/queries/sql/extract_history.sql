-- uses: combine_sources
SELECT symbol, bar_time, source, open_price, high_price, low_price, close_price, volume, value
FROM combine_sources
WHERE symbol IS NOT NULL
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY list_position(['VNDirect', 'SSI', 'TCBS'], source)) = 1
    AND row_number() OVER (PARTITION BY symbol, source, bar_time ORDER BY payload_id DESC, item_index DESC) = 1
