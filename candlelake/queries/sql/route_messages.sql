-- uses: envelopes
SELECT coalesce(handler, 'all') AS route, count(*) FILTER (is_sound) AS processed,
       count(*) FILTER (NOT is_sound) AS failed, count(*) AS total,
       if(total > 0, processed / total, 0) AS success_rate
FROM (
    SELECT is_sound,
           CASE WHEN topic IN ('vn-market-ticks', 'vn-market-bars', 'vn-market-indices') THEN 'market_data'
                WHEN topic = 'vn-trading-signals' THEN 'trading_signals'
                WHEN topic = 'vn-risk-events' THEN 'risk_events' ELSE 'none' END AS handler
    FROM envelopes
)
GROUP BY ROLLUP (handler)
