-- uses: clean_points, share_counts
SELECT symbol, data_timestamp::DATE AS trade_date, count(*) AS trades_count, sum(p.volume)::BIGINT AS volume,
       avg(p.volume) AS avg_trade_size, sum(p.volume) / max(shares) AS turnover_ratio
FROM clean_points p LEFT JOIN share_counts USING (symbol)
GROUP BY symbol, trade_date
