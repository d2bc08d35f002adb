-- The risk records with their time read from its text.
SELECT *, if(regexp_full_match(event_time, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?'),
             TRY_CAST(event_time AS TIMESTAMP), NULL) AS event_timestamp
FROM risk_events
