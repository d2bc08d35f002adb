-- uses: clean_bars
WITH days AS (
    SELECT portfolio_id, position_date AS trade_date,
           coalesce(sum(nullif(daily_pnl, 'NaN')), 0) / max(nullif(capital, 'NaN')) AS gain
    FROM portfolio_positions
    GROUP BY portfolio_id, position_date
    HAVING max(nullif(capital, 'NaN')) > 0
), curve AS (
    SELECT *, equity / greatest(1, max(equity) OVER (PARTITION BY portfolio_id ORDER BY trade_date)) - 1 AS drawdown
    FROM (SELECT *, product(1 + gain) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS equity FROM days)
)
SELECT portfolio_id, count(*) AS trading_days, product(1 + gain) - 1 AS total_return, min(drawdown) AS max_drawdown,
       sqrt(252) * avg(gain) / nullif(stddev_samp(gain), 0) AS sharpe_ratio,
       sqrt(252) * avg(gain) / nullif(sqrt(avg(least(gain, 0) ^ 2)), 0) AS sortino_ratio,
       252 * avg(gain) / nullif(abs(min(drawdown)), 0) AS calmar_ratio,
       sqrt(252) * stddev_samp(gain - market) AS tracking_error,
       252 * avg(gain - market) / nullif(tracking_error, 0) AS information_ratio
FROM curve LEFT JOIN (
    SELECT trade_date, avg(move) AS market FROM clean_bars JOIN listings USING (symbol) WHERE is_vn30 GROUP BY ALL
) USING (trade_date)
GROUP BY portfolio_id
