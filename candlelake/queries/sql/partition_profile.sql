-- uses: row_dates
SELECT *, (sum(row_count) OVER whole)::BIGINT AS table_rows,
       (sum(advised_files) OVER whole)::BIGINT AS table_files, table_files > 100 AS needs_compaction
FROM (
    SELECT table_name, data_date, count(*) AS row_count, row_count * 500 / 1048576 AS size_mb,
           greatest(floor(size_mb / 256), 1)::BIGINT AS advised_files
    FROM row_dates
    WHERE table_name <> 'daily_prices'
    GROUP BY table_name, data_date
)
WINDOW whole AS (PARTITION BY table_name)
