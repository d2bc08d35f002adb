SELECT symbol, count(*) AS records, min(trade_date) AS first_date, max(trade_date) AS last_date,
       min(least(open_price, high_price, low_price, close_price))::DOUBLE AS min_price,
       max(greatest(open_price, high_price, low_price, close_price))::DOUBLE AS max_price,
       avg(volume) AS avg_volume, coalesce(sum(value), 0)::DOUBLE AS total_value,
       count(open_price + high_price + low_price + volume + value) < records AS has_nulls,
       coalesce(bool_or(high_price < greatest(open_price, close_price)
                        OR low_price > least(open_price, close_price)), false) AS price_inconsistent,
       coalesce(min(volume) <= 0, false) AS bad_volume, coalesce(min(value) <= 0, false) AS bad_value,
       min_price < 1000 OR max_price > 1000000 AS unusual_prices,
       NOT (has_nulls OR price_inconsistent OR bad_volume OR bad_value OR unusual_prices) AS passed
FROM daily_prices
GROUP BY symbol
