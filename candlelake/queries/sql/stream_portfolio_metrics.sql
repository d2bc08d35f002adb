-- uses: typed_messages
SELECT entry.key AS metric,
       last(if(entry.type ~ 'U?BIGINT|DOUBLE', entry.value, NULL)::DOUBLE ORDER BY arrival) AS metric_value,
       arg_max(event_time, arrival) AS event_time, count(*) AS updates
FROM typed_messages, json_each(data, '$.metrics') AS entry
WHERE is_sound AND message_type = 'risk' AND topic = 'vn-risk-events' AND symbol = 'PORTFOLIO'
  AND json_type(data, 'metrics') = 'OBJECT'
GROUP BY metric
