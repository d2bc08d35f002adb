SELECT symbol, trade_date, close_price, volume, data_source, commit_version
FROM price_commits
WHERE committed_at <= '2024-12-12 17:50:00'
QUALIFY commit_version = max(commit_version) OVER (PARTITION BY symbol, trade_date) AND operation <> 'DELETE'
