-- uses: clean_bars
SELECT trade_date, criteria,
       (row_number() OVER (PARTITION BY trade_date, criteria ORDER BY abs(measure) DESC, symbol))::INT AS place,
       symbol, measure
FROM (
    SELECT trade_date, symbol, 'volume' AS criteria, volume::DOUBLE AS measure FROM clean_bars WHERE volume > 0
    UNION ALL SELECT trade_date, symbol, 'value', value::DOUBLE FROM clean_bars WHERE value > 0
    UNION ALL SELECT trade_date, symbol, 'gainers', move FROM clean_bars WHERE move > 0
    UNION ALL SELECT trade_date, symbol, 'losers', move FROM clean_bars WHERE move < 0
)
QUALIFY place <= 10
