-- uses: returns_and_risk, rsi_stochastic, bollinger_atr, volume_indicators
WITH features AS (
    SELECT unnest(['returns_1d', 'volatility_30d', 'rsi_14', 'bb_position', 'volume_ratio']) AS feature_name,
           date_trunc('month', trade_date)::DATE AS feature_month,
           unnest([returns_1d, volatility_30d, rsi_14, bb_position, volume_ratio]) AS value
    FROM returns_and_risk JOIN rsi_stochastic USING (symbol, trade_date)
    JOIN bollinger_atr USING (symbol, trade_date) JOIN volume_indicators USING (symbol, trade_date)
), shares AS (
    SELECT feature_name, feature_month, round(value, 6) AS value,
           1 / count(*) OVER (PARTITION BY feature_name, feature_month) AS share
    FROM features
    WHERE value IS NOT NULL
), distances AS (
    SELECT feature_name, feature_month, if(min(share) < 0 AND max(share) > 0, max(abs(gap)), NULL) AS ks_statistic
    FROM (
        SELECT *, sum(share) OVER (PARTITION BY feature_name, feature_month ORDER BY value) AS gap
        FROM (FROM shares
              UNION ALL SELECT feature_name, (feature_month + INTERVAL 1 MONTH)::DATE, value, -share FROM shares)
    )
    GROUP BY ALL
)
SELECT feature_name, feature_month, count(*) AS row_count, count(*) - count(value) AS null_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       ks_statistic, coalesce(ks_statistic > 0.1 + 1e-9, false) AS drifted
FROM features LEFT JOIN distances USING (feature_name, feature_month)
GROUP BY feature_name, feature_month, ks_statistic
