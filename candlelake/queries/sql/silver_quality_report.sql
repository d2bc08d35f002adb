-- uses: clean_points
SELECT count(*) AS total_records, min(data_timestamp) AS first_timestamp, max(data_timestamp) AS last_timestamp,
       avg(1) AS avg_completeness, avg(accuracy) AS avg_accuracy, avg(reliability) AS avg_reliability,
       round_even(coalesce(0.4 + 0.4 * avg_accuracy + 0.2 * avg_reliability, 0), 3) AS quality_score
FROM clean_points
