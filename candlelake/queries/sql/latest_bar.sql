SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, value
FROM source_bars
WHERE source = 'VNDirect' AND trade_date >= (SELECT max(trade_date) - 1 FROM source_bars)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, bar_id DESC) = 1
