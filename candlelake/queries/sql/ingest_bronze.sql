-- uses: point_offences
SELECT batch_id, records, count(*) FILTER (NOT passed) AS failed_rules,
       sum(weight) FILTER (passed) / sum(weight) AS quality_score,
       quality_score >= 0.5 AS accepted, if(accepted, records, 0) AS records_written
FROM (
    SELECT batch_id, quiet, weight, count(*) AS records,
           rule_name = 'data_freshness' OR count_if(offends) * 100 <= count(*) * tolerance AS passed
    FROM point_offences
    GROUP BY batch_id, rule_name, quiet, weight, tolerance
)
WHERE NOT (quiet AND passed)
GROUP BY batch_id, records
