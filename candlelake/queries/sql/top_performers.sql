-- uses: clean_bars
SELECT (row_number() OVER (ORDER BY returns_21d DESC, symbol))::INT AS place,
       symbol, trade_date, returns_21d, volume, quality_score
FROM clean_bars
WHERE trade_date = (SELECT max(trade_date) FROM clean_bars) AND returns_21d IS NOT NULL
QUALIFY place <= 10
