-- uses: snapshot_at_version
SELECT (SELECT max(commit_version) + 1 FROM price_commits) AS commit_version,
       CASE WHEN latest.symbol IS NULL THEN 'insert' WHEN wanted.symbol IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       symbol, trade_date, wanted.close_price, wanted.volume, wanted.data_source
FROM snapshot_at_version wanted
FULL JOIN (FROM commit_spans WHERE next_version = 1000000 AND operation <> 'DELETE') latest
    USING (symbol, trade_date)
WHERE change_type <> 'update' OR wanted.close_price IS DISTINCT FROM latest.close_price
   OR wanted.volume IS DISTINCT FROM latest.volume OR wanted.data_source IS DISTINCT FROM latest.data_source
