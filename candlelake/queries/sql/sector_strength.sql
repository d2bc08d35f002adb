-- uses: clean_bars
SELECT *, avg(returns_21d) OVER (PARTITION BY sector, trade_date) AS sector_return,
       (1 + returns_21d) / (1 + sector_return) AS sector_relative_strength
FROM (
    SELECT symbol, trade_date, coalesce(sector, 'Other') AS sector, returns_21d
    FROM clean_bars LEFT JOIN listings USING (symbol)
)
