-- uses: clean_bars
SELECT symbol, trade_date, coalesce(sector, 'Other') AS sector,
       if(open_price > 0, open_price::DOUBLE, close) AS open_price, high AS high_price, low AS low_price,
       close AS close_price, volume, value::DOUBLE AS value
FROM clean_bars LEFT JOIN listings USING (symbol)
WHERE trade_date >= (SELECT max(trade_date) - 365 FROM clean_bars)
