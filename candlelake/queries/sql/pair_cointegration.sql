-- uses: pair_series
WITH lines AS (
    SELECT symbol_a, symbol_b, count(*) AS observations, regr_slope(a, b) AS hedge_ratio,
           regr_intercept(a, b) AS intercept
    FROM pair_series
    GROUP BY symbol_a, symbol_b
    HAVING observations >= 60 AND min(a) < max(a) AND min(b) < max(b)
), residuals AS (
    SELECT lines.*, a - intercept - hedge_ratio * b AS e,
           lag(e) OVER (PARTITION BY symbol_a, symbol_b ORDER BY trade_date) AS x, e - x AS y
    FROM pair_series JOIN lines USING (symbol_a, symbol_b)
)
SELECT * EXCLUDE (xx, slope, errors),
       if(least(xx, errors) > 1e-18, slope / sqrt(abs(errors) / (observations - 2) / xx), NULL) AS test_statistic,
       coalesce(test_statistic < -3.34, false) AS cointegrated
FROM (
    SELECT symbol_a, symbol_b, observations, hedge_ratio, intercept, sum(x * x) AS xx,
           sum(x * y) / xx AS slope, sum(y * y) - slope * sum(x * y) AS errors
    FROM residuals
    GROUP BY symbol_a, symbol_b, observations, hedge_ratio, intercept
)
