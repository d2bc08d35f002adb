-- uses: commit_spans
SELECT 10::BIGINT AS first_version, 30::BIGINT AS second_version, count(a.symbol) AS first_count,
       count(b.symbol) AS second_count, second_count - first_count AS difference,
       count(*) - first_count AS added, count(*) - second_count AS removed,
       count(a.symbol || b.symbol) FILTER (
           a.close_price IS DISTINCT FROM b.close_price OR a.volume IS DISTINCT FROM b.volume
           OR a.data_source IS DISTINCT FROM b.data_source
       ) AS changed
FROM (FROM commit_spans WHERE commit_version <= 10 AND next_version > 10 AND operation <> 'DELETE') a
FULL JOIN (FROM commit_spans WHERE commit_version <= 30 AND next_version > 30 AND operation <> 'DELETE') b
    USING (symbol, trade_date)
