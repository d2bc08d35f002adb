-- uses: commit_spans
SELECT commit_version, max(committed_at) AS committed_at, max(operation) AS operation,
       count(*) FILTER (c.operation <> 'DELETE' AND NOT was_present) AS rows_inserted,
       count(*) FILTER (c.operation <> 'DELETE' AND was_present) AS rows_updated,
       count(*) FILTER (c.operation = 'DELETE' AND was_present) AS rows_deleted,
       (SELECT count(*) FROM commit_spans live
        WHERE live.operation <> 'DELETE'
          AND live.commit_version <= c.commit_version AND live.next_version > c.commit_version) AS table_rows
FROM commit_spans c
GROUP BY commit_version
ORDER BY commit_version DESC
LIMIT 50
