SELECT symbol, trade_date, open_price::VARCHAR::DECIMAL(15, 2) AS open_price,
       high_price::VARCHAR::DECIMAL(15, 2) AS high_price, low_price::VARCHAR::DECIMAL(15, 2) AS low_price,
       close_price::VARCHAR::DECIMAL(15, 2) AS close_price, volume, value::VARCHAR::DECIMAL(20, 2) AS value,
       source AS data_source,
       if(EXISTS (FROM daily_prices d WHERE d.symbol = s.symbol AND d.trade_date = s.trade_date),
          'updated', 'inserted') AS merge_action
FROM source_bars s
QUALIFY trade_date IS NULL OR row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY list_position(['SSI', 'VNDirect', 'TCBS'], source), bar_id DESC
) = 1
UNION ALL
SELECT * EXCLUDE (data_quality_score), 'kept' FROM daily_prices ANTI JOIN source_bars USING (symbol, trade_date)
