SELECT signal_id, symbol, signal_time, strategy_name, signal_type, confidence, 'strategy' AS source,
       coalesce(year(signal_time), 2025)::INT AS year, coalesce(month(signal_time), 1)::INT AS month,
       coalesce(day(signal_time), 1)::INT AS day,
       concat_ws(',', if(signal_id IS NULL, 'signal_id', NULL), if(symbol IS NULL, 'symbol', NULL),
                 if(signal_time IS NULL, 'signal_time', NULL), if(strategy_name IS NULL, 'strategy_name', NULL),
                 if(signal_type IS NULL, 'signal_type', NULL), if(confidence IS NULL, 'confidence', NULL),
                 if(market_price IS NULL, 'market_price', NULL), if(is_active IS NULL, 'is_active', NULL),
                 if(created_at IS NULL, 'created_at', NULL)) AS missing_fields,
       missing_fields = '' AS accepted
FROM trading_signals
