-- uses: clean_points, normalize_dividends, trade_activity
WITH events AS (
    SELECT d.symbol, ex_date, 1 + if(share_dividend > 0, share_dividend, 0) AS dilution,
           1 - if(cash_dividend > 0 AND cash_dividend < close_price, cash_dividend / close_price, 0) AS kept
    FROM normalize_dividends d ASOF JOIN clean_points p ON d.symbol = p.symbol AND ex_date::TIMESTAMP > data_timestamp
), factored AS (
    SELECT p.*, data_timestamp::DATE AS trade_date,
           coalesce(product(kept / dilution), 1) AS factor, coalesce(product(dilution), 1) AS growth
    FROM clean_points p LEFT JOIN events e ON p.symbol = e.symbol AND ex_date > data_timestamp::DATE
    GROUP BY ALL
)
SELECT symbol, data_timestamp, close_price, f.volume, open_price * factor AS adj_open,
       high_price * factor AS adj_high, low_price * factor AS adj_low, close_price * factor AS adj_close,
       floor(f.volume * growth + 0.5000005)::BIGINT AS adj_volume,
       trades_count::INTEGER AS trades_count, avg_trade_size, turnover_ratio
FROM factored f JOIN trade_activity USING (symbol, trade_date)
