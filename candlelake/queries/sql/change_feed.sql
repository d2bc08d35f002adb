-- uses: commit_spans
SELECT commit_version, committed_at, if(was_present, 'update_postimage', 'insert') AS change_type,
       symbol, trade_date, close_price, volume, data_source
FROM commit_spans
WHERE commit_version BETWEEN 10 AND 30 AND operation <> 'DELETE'
UNION ALL
SELECT commit_version, committed_at, if(operation = 'DELETE', 'delete', 'update_preimage'),
       symbol, trade_date, earlier.*
FROM commit_spans
WHERE commit_version BETWEEN 10 AND 30 AND was_present
