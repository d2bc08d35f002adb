-- uses: clean_bars
SELECT * EXCLUDE (sparse), (sign(bad_symbols) + sparse)::BIGINT AS failed_rules,
       if(bad_symbols > 0, 16, 19) / (19 + 2 * sparse) AS quality_score
FROM (
    SELECT trade_date, count(*) AS total_records, count(*) FILTER (symbol !~ '^[A-Z]{3,4}$') AS bad_symbols,
           count(*) FILTER (bar = 1) AS null_returns, count(*) FILTER (bar <= 2) AS null_volatilities,
           (null_returns * 20 > total_records)::INT + (null_volatilities * 20 > total_records)::INT AS sparse
    FROM clean_bars
    GROUP BY trade_date
)
