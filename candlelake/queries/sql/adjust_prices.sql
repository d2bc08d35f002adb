-- uses: normalize_dividends
WITH bars AS (FROM daily_prices WHERE close_price > 0), events AS (
    SELECT d.symbol, ex_date, 1 + if(share_dividend > 0, share_dividend, 0) AS dilution,
           1 - if(cash_dividend > 0 AND cash_dividend < close_price, cash_dividend / close_price, 0) AS kept
    FROM normalize_dividends d ASOF JOIN bars b ON d.symbol = b.symbol AND ex_date > trade_date
)
SELECT symbol, trade_date, open_price * factor AS adj_open, high_price * factor AS adj_high,
       low_price * factor AS adj_low, close_price * factor AS adj_close, volume * growth AS adj_volume
FROM (
    SELECT b.*, coalesce(product(kept / dilution), 1) AS factor, coalesce(product(dilution), 1) AS growth
    FROM bars b LEFT JOIN events e ON b.symbol = e.symbol AND ex_date > trade_date
    GROUP BY ALL
)
