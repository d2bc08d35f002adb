-- uses: current_vendor_bars
SELECT symbol, trade_date, source, open_price, high_price, low_price, close_price, volume, value
FROM current_vendor_bars JOIN listings USING (symbol)
WHERE is_vn30 AND trade_date BETWEEN '2024-12-01' AND '2024-12-31'
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY list_position(['SSI', 'VNDirect', 'TCBS'], source)) = 1
