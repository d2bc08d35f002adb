-- uses: landed_points
-- For each point and bronze rule, whether the point offends it.
SELECT batch_id, rule_name, coalesce(offends, false) AS offends,
       rule_name LIKE '%_precision' OR rule_name LIKE '%_completeness' AS quiet,
       if(rule_name LIKE '%_completeness', 5, 0) AS tolerance,
       CASE WHEN rule_name = 'price_limits' THEN 1
            WHEN quiet OR rule_name IN ('data_freshness', 'trading_hours') THEN 2 ELSE 3 END AS weight
FROM (
    SELECT batch_id,
           NOT coalesce(regexp_full_match(symbol, '[A-Z]{3,4}'), false) AS symbol_format,
           COLUMNS('(.*_price)$') < 0 AS '\1_positive',
           COLUMNS('(.*_price)$') % 1 <> 0 AS '\1_precision',
           COLUMNS('(.*volume)$') < 0 AS '\1_non_negative',
           open_price + high_price + low_price + close_price IS NOT NULL
               AND NOT (open_price BETWEEN low_price AND high_price
                        AND close_price BETWEEN low_price AND high_price) AS ohlc_consistency,
           COLUMNS('^(source|symbol|close_price|data_timestamp)$') IS NULL AS '\1_required',
           COLUMNS('^(open_price|high_price|low_price|volume)$') IS NULL AS '\1_completeness',
           ingestion_timestamp < max(ingestion_timestamp) OVER () - INTERVAL 30 MINUTE AS data_freshness,
           NOT (data_timestamp::TIME BETWEEN '09:00:00' AND '11:30:00'
                OR data_timestamp::TIME BETWEEN '13:00:00' AND '15:00:00') AS trading_hours,
           false AS price_limits
    FROM landed_points
) UNPIVOT INCLUDE NULLS (offends FOR rule_name IN (COLUMNS(* EXCLUDE batch_id)))
