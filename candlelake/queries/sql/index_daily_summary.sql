-- The percent change is rounded in whole numbers, as DuckDB divides decimals as doubles.
SELECT * EXCLUDE (change, base),
       if(base IS NULL, 0, sign(change) * sign(base) * 0.01
          * ((abs(change) * 20000 + abs(base)) // nullif(2 * abs(base), 0)))::DECIMAL(20, 2) AS price_change_pct
FROM (
    SELECT symbol, company_name, sector, trade_date, close_price, volume, value,
           lag(close_price, 1, close_price) OVER series AS prev_close,
           ((close_price - prev_close) * 100)::BIGINT AS change,
           (lag(close_price) OVER series * 100)::BIGINT AS base
    FROM daily_prices JOIN listings USING (symbol)
    WHERE is_vn30
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
)
