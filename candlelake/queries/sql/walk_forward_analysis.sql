-- uses: adjust_prices, moving_averages_macd
WITH means AS (
    SELECT symbol, trade_date, unnest([5, 10, 20, 50, 200]) AS period,
           unnest([sma_5, sma_10, sma_20, sma_50, sma_200]) AS mean
    FROM moving_averages_macd
), positions AS (
    SELECT symbol, trade_date, bar, adj_close, fast.period AS fast_period, slow.period AS slow_period,
           (fast.mean - slow.mean > 1e-9 * close)::INTEGER AS held
    FROM means fast JOIN means slow USING (symbol, trade_date)
    JOIN clean_bars USING (symbol, trade_date) JOIN adjust_prices USING (symbol, trade_date)
    WHERE fast.period < slow.period
), returns AS (
    SELECT *, lag(held, 1, 0) OVER run AS before,
           greatest(-1, before * coalesce(adj_close / lag(adj_close) OVER run - 1, 0) - 0.0025 * abs(held - before))
               AS net
    FROM positions
    WINDOW run AS (PARTITION BY symbol, fast_period, slow_period ORDER BY bar)
), months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS test_month, fast_period, slow_period,
           arg_min(trained, bar) AS train_return, count(*) AS test_bars, sum(net) AS test_return
    FROM (
        SELECT *, sum(net) OVER (
            PARTITION BY symbol, fast_period, slow_period ORDER BY bar ROWS BETWEEN 126 PRECEDING AND 1 PRECEDING
        ) AS trained
        FROM returns
    )
    GROUP BY symbol, test_month, fast_period, slow_period
    HAVING min(bar) > 126
)
FROM (FROM months QUALIFY train_return >= max(train_return) OVER (PARTITION BY symbol, test_month) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY symbol, test_month ORDER BY fast_period, slow_period) = 1
