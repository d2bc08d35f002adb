SELECT count(*) AS total_records, count(DISTINCT symbol) AS symbols,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       6 * count(*) - count(open_price) - count(high_price) - count(low_price) - count(close_price)
           - count(volume) - count(value) AS null_cells,
       count(*) - count(*) FILTER (open_price BETWEEN low_price AND high_price
                                   AND close_price BETWEEN low_price AND high_price) AS inconsistent_rows,
       count(*) - count(*) FILTER (volume > 0) AS bad_volume_rows,
       count(*) - count(*) FILTER (value > 0) AS bad_value_rows,
       inconsistent_rows = 0 AS prices_consistent, bad_volume_rows = 0 AS volumes_positive,
       bad_value_rows = 0 AS values_positive
FROM daily_prices
