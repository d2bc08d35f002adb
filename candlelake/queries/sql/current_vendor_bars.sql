-- Each vendor's last fetched bar of each symbol and date.
SELECT * FROM source_bars
WHERE source IN ('SSI', 'VNDirect', 'TCBS') AND trade_date IS NOT NULL
QUALIFY bar_id = max(bar_id) OVER (PARTITION BY source, symbol, trade_date)
