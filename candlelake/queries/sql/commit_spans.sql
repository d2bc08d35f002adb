-- Every commit with the values that its key had before, and the version that next touches the key.
SELECT *, coalesce(lead(commit_version) OVER same_key, 1000000) AS next_version,
       coalesce(lag(operation) OVER same_key <> 'DELETE', false) AS was_present,
       lag({close_price: close_price, volume: volume, data_source: data_source}) OVER same_key AS earlier
FROM price_commits
WINDOW same_key AS (PARTITION BY symbol, trade_date ORDER BY commit_version)
