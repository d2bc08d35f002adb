SELECT symbol, round_even(arg_min(close_price, trade_date)::DOUBLE, 0) AS first_close,
       round_even(arg_max(close_price, trade_date)::DOUBLE, 0) AS last_close,
       round_even(min(close_price)::DOUBLE, 0) AS min_close, round_even(max(close_price)::DOUBLE, 0) AS max_close,
       round_even(avg(close_price), 0) AS mean_close, round_even(avg(volume), 0) AS mean_volume,
       round_even(coalesce(sum(value), 0), 0)::DOUBLE AS total_value,
       100 * (arg_max(close_price, trade_date) / nullif(arg_min(close_price, trade_date), 0) - 1)
           AS period_return_pct
FROM daily_prices
GROUP BY symbol
