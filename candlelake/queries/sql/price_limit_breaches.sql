-- uses: landed_points, clean_bars
SELECT DISTINCT point_id, p.symbol, data_timestamp, p.close_price, trade_date AS reference_date,
       b.close AS reference_close, if(p.close_price > b.close, 'UP', 'DOWN') AS direction,
       p.close_price / b.close - 1 AS move
FROM landed_points p ASOF JOIN clean_bars b ON p.symbol = b.symbol AND data_timestamp::DATE > trade_date
WHERE p.close_price > 0 AND round(abs(p.close_price - b.close) * 100 - 7 * b.close, 6) > 0
