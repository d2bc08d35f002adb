-- uses: current_vendor_bars
SELECT symbol, trade_date, source, open_price, high_price, low_price, close_price, volume, value
FROM current_vendor_bars
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY list_position(['VNDirect', 'SSI', 'TCBS'], source)) = 1
