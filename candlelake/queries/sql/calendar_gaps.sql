WITH spans AS (
    SELECT symbol, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS day
    FROM daily_prices
    GROUP BY symbol
)
SELECT s.symbol, day AS missing_date, trade_date AS previous_date, close_price AS previous_close,
       count(*) OVER (PARTITION BY s.symbol, trade_date) AS gap_length
FROM spans s ASOF JOIN daily_prices d ON s.symbol = d.symbol AND day >= trade_date
WHERE day <> trade_date AND isodow(day) <= 5 AND day NOT BETWEEN '2024-02-10' AND '2024-02-14'
  AND day NOT IN ('2024-01-01', '2024-04-18', '2024-04-30', '2024-05-01', '2024-09-02')
