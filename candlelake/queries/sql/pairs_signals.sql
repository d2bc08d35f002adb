-- uses: pair_series
SELECT symbol_a, symbol_b, trade_date, corr(a, b) OVER recent AS correlation,
       (a - b - avg(a - b) OVER recent) / stddev_samp(a - b) OVER recent AS z_score,
       if(z_score > 0, 'SELL', 'BUY') AS action_a, lead(trade_date, 5) OVER pair AS exit_date
FROM pair_series
WINDOW pair AS (PARTITION BY symbol_a, symbol_b ORDER BY trade_date), recent AS (pair ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60 AND correlation >= 0.8 AND abs(z_score) >= 2.5
    AND least(stddev_samp(a) OVER recent, stddev_samp(b) OVER recent, stddev_samp(a - b) OVER recent) > 1e-10
