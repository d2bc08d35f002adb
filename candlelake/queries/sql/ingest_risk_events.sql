-- uses: timed_risk_events
SELECT event_id, event_timestamp, event_type, severity, symbol, description, 'risk_manager' AS source,
       coalesce(year(event_timestamp), 2025)::INT AS year, coalesce(month(event_timestamp), 1)::INT AS month,
       coalesce(day(event_timestamp), 1)::INT AS day,
       concat_ws(',', if(event_id IS NULL, 'event_id', NULL),
                 if(event_timestamp IS NULL, 'event_timestamp', NULL),
                 if(event_type IS NULL, 'event_type', NULL), if(severity IS NULL, 'severity', NULL),
                 if(risk_metric IS NULL, 'risk_metric', NULL), if(current_value IS NULL, 'current_value', NULL),
                 if(threshold_value IS NULL, 'threshold_value', NULL),
                 if(breach_magnitude IS NULL, 'breach_magnitude', NULL),
                 if(action_required IS NULL, 'action_required', NULL),
                 if(description IS NULL, 'description', NULL),
                 if(is_resolved IS NULL, 'is_resolved', NULL)) AS missing_fields,
       missing_fields = '' AS accepted
FROM timed_risk_events
