WITH silver AS (
    SELECT d.*, trade_date AS timestamp, exchange, high_price + low_price + close_price AS thrice_vwap,
           NULL::INT AS bid_price, NULL::INT AS ask_price, NULL::INT AS bid_volume, NULL::INT AS ask_volume
    FROM daily_prices d LEFT JOIN listings USING (symbol)
), offences AS (
    SELECT symbol !~ '^[A-Z]{3,4}$' AS symbol_format,
           COLUMNS('(.*_price)$') < 0 AS '\1_positive',
           COLUMNS('(.*_price)$') % 1 <> 0 AS '\1_precision',
           COLUMNS('(.*volume)$') < 0 AS '\1_non_negative',
           open_price + thrice_vwap IS NOT NULL
               AND NOT (open_price BETWEEN low_price AND high_price
                        AND close_price BETWEEN low_price AND high_price) AS ohlc_consistency,
           COLUMNS('^(symbol|timestamp|close_price|volume)$') IS NULL AS '\1_required',
           COLUMNS('^(open_price|high_price|low_price)$') IS NULL AS '\1_completeness',
           thrice_vwap IS NULL AS vwap_completeness,
           exchange NOT IN ('', 'HOSE', 'HNX', 'UPCOM') AS exchange_validation,
           thrice_vwap NOT BETWEEN 3 * low_price AND 3 * high_price AS calculated_fields,
           false AS data_consistency
    FROM silver
), rules AS (
    SELECT rule_name, count(*) FILTER (offends) AS affected_records,
           rule_name ~ '^.*_(precision|completeness)$' AS quiet,
           CASE WHEN rule_name IN ('calculated_fields', 'data_consistency') THEN 1
                WHEN quiet OR rule_name = 'exchange_validation' THEN 2 ELSE 3 END AS weight,
           weight = 1 OR affected_records * 20 <= if(rule_name LIKE '%_completeness', count(*), 0) AS passed
    FROM offences UNPIVOT INCLUDE NULLS (offends FOR rule_name IN (COLUMNS(*)))
    GROUP BY rule_name
)
SELECT rule_name, ['INFO', 'WARNING', 'ERROR'][weight] AS rule_level, affected_records, passed,
       sum(if(passed, weight, 0)) OVER () / sum(weight) OVER () AS quality_score
FROM rules
WHERE NOT (quiet AND passed)
