-- uses: clean_points
SELECT symbol, data_timestamp, if(l.is_vn30, 'HOSE', 'HNX') AS exchange, coalesce(sector, 'Other') AS sector,
       coalesce(market_cap_category, 'SMALL') AS market_cap_category, coalesce(l.is_vn30, false) AS is_vn30,
       open_price, high_price, low_price, close_price, volume,
       close_price - previous AS price_change,
       coalesce((close_price - previous) / previous, 0) AS price_change_pct,
       previous * 1.07 AS price_limit_up, previous * 0.93 AS price_limit_down,
       if(volume > 0, (high_price + low_price + close_price) / 3, close_price) AS vwap,
       ask_price - bid_price AS bid_ask_spread,
       accuracy AS data_accuracy_score, reliability AS source_reliability_score
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY data_timestamp) AS previous FROM clean_points)
LEFT JOIN listings l USING (symbol)
