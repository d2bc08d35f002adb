-- uses: clean_bars
SELECT max(trade_date) AS latest_date, count(*) AS total_symbols, avg(quality_score) AS avg_quality,
       avg(deviation) * sqrt(252) AS avg_volatility, avg(returns_21d) AS avg_monthly_return,
       max(volume) AS max_volume, min(volume) AS min_volume, count(*) FILTER (is_vn30) AS vn30_count,
       avg(returns_21d) FILTER (is_vn30) AS vn30_avg_return
FROM (
    SELECT *, stddev_samp(move) OVER (PARTITION BY symbol ORDER BY bar ROWS 29 PRECEDING) AS deviation
    FROM clean_bars
    QUALIFY trade_date = max(trade_date) OVER ()
) LEFT JOIN listings USING (symbol)
