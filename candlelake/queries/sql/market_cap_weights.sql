-- uses: clean_bars, share_counts
SELECT symbol, trade_date, close * coalesce(shares, 1000000) AS market_cap, market_cap AS enterprise_value,
       0.7 * market_cap AS free_float_market_cap,
       if(is_vn30, market_cap / sum(market_cap) OVER (PARTITION BY trade_date, is_vn30), 0) AS vn30_weight
FROM clean_bars LEFT JOIN listings USING (symbol) LEFT JOIN share_counts USING (symbol)
