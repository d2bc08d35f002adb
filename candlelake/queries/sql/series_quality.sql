SELECT *,
       (if(null_values > 0, 0.9, 1) * if(range_errors > 0, 0.8, 1) * if(zero_volumes * 10 > record_count, 0.9, 1)
        * if(record_count < 0.9 * weekdays, 0.8, 1) * if(extreme_moves * 20 > record_count, 0.95, 1))::DOUBLE
           AS quality_score,
       if(quality_score > 0.7, 'valid', 'poor_quality') AS status
FROM (
    SELECT source, symbol, count(*) AS record_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
           count(*) - count(value) AS null_values,
           count(*) FILTER (high_price < greatest(open_price, close_price)
                            OR low_price > least(open_price, close_price)) AS range_errors,
           count(*) FILTER (volume = 0) AS zero_volumes,
           len(list_filter(generate_series(first_date, last_date, INTERVAL 1 DAY), lambda d: isodow(d) <= 5))
               AS weekdays,
           count(*) FILTER (round(abs(close_price - previous) * 10 - abs(previous), 6) > 0) AS extreme_moves
    FROM (
        SELECT *, lag(close_price) OVER (PARTITION BY source, symbol ORDER BY trade_date, bar_id) AS previous
        FROM source_bars
        WHERE trade_date IS NOT NULL
    )
    GROUP BY source, symbol
)
