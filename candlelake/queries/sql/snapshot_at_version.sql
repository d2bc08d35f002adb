-- uses: commit_spans
SELECT symbol, trade_date, close_price, volume, data_source, commit_version
FROM commit_spans
WHERE commit_version <= 20 AND next_version > 20 AND operation <> 'DELETE'
