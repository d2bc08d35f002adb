SELECT *,
       on_list OR normalized IN (
           SELECT symbol FROM source_bars
           WHERE source = 'VNDirect' AND trade_date >= (SELECT max(trade_date) - 5 FROM source_bars)
       ) AS vndirect_valid,
       on_list OR normalized IN (SELECT symbol FROM source_bars WHERE source = 'TCBS') AS tcbs_valid,
       normalized IN (SELECT symbol FROM source_bars WHERE source = 'SSI') AS ssi_valid
FROM (
    SELECT DISTINCT symbol, upper(symbol) AS normalized,
           upper(symbol) IN (SELECT symbol FROM listings WHERE is_vn30) AS on_list
    FROM market_points
    WHERE symbol IS NOT NULL
)
