WITH checked AS (
    SELECT 'source_bars' AS table_name, MAP {
        'duplicate_key': trade_date IS NOT NULL
            AND row_number() OVER (PARTITION BY source, symbol, trade_date) > 1,
        'unknown_symbol': symbol NOT IN (SELECT symbol FROM listings)
    } AS checks
    FROM source_bars
    UNION ALL
    SELECT 'trading_signals', MAP {
        'duplicate_key': signal_id IS NOT NULL AND row_number() OVER (PARTITION BY signal_id) > 1,
        'unknown_symbol': symbol NOT IN (SELECT symbol FROM listings),
        'unknown_strategy': strategy_name NOT IN (SELECT strategy_name FROM strategy_definitions),
        'signal_type': signal_type NOT IN ('BUY', 'SELL', 'HOLD'),
        'confidence': confidence < 0 OR confidence > 1
    }
    FROM trading_signals
    UNION ALL
    SELECT 'risk_events', MAP {
        'duplicate_key': event_id IS NOT NULL AND row_number() OVER (PARTITION BY event_id) > 1,
        'unknown_symbol': symbol NOT IN (SELECT symbol FROM listings),
        'unknown_strategy': strategy NOT IN (SELECT strategy_name FROM strategy_definitions),
        'severity': severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
    }
    FROM risk_events
)
SELECT table_name, entry.key AS check_name, count(*) AS total_rows, count(*) FILTER (entry.value) AS violations
FROM (SELECT table_name, unnest(map_entries(checks)) AS entry FROM checked)
GROUP BY ALL
