-- uses: point_offences
SELECT rule_name, ['INFO', 'WARNING', 'ERROR'][weight] AS rule_level, affected_records, passed,
       sum(if(passed, weight, 0)) OVER () / sum(weight) OVER () AS quality_score
FROM (
    SELECT rule_name, quiet, weight, count(*) FILTER (offends) AS affected_records,
           affected_records * 100 <= count(*) * tolerance AS passed
    FROM point_offences
    GROUP BY rule_name, quiet, weight, tolerance
)
WHERE NOT (quiet AND passed)
