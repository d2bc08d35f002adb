-- uses: current_vendor_bars
-- What a reader gets back from the replayed bars, without the payload's text.
SELECT 'vn-market-ticks' AS topic, symbol AS message_key, 'historical' AS source,
       trade_date::TIMESTAMP AS event_time, row_number() OVER (ORDER BY symbol, trade_date) AS sequence_id,
       close_price, volume
FROM (
    SELECT * FROM current_vendor_bars SEMI JOIN listings USING (symbol)
    WHERE trade_date >= (SELECT max(trade_date) - 30 FROM current_vendor_bars)
    QUALIFY rank() OVER (PARTITION BY symbol ORDER BY list_position(['VNDirect', 'SSI', 'TCBS'], source)) = 1
)
