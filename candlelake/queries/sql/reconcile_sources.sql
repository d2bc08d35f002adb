-- uses: current_vendor_bars
WITH bases AS (
    SELECT symbol, source, count(*) OVER (PARTITION BY symbol) AS total_sources_available
    FROM current_vendor_bars
    GROUP BY symbol, source
    QUALIFY total_sources_available > 1 AND row_number() OVER (
        PARTITION BY symbol ORDER BY count(*) DESC, list_position(['VNDirect', 'SSI', 'TCBS'], source)
    ) = 1
)
SELECT symbol, trade_date, b.source AS base_source, b.open_price, b.high_price, b.low_price, b.close_price,
       b.volume, b.value, count(*) AS data_sources, total_sources_available,
       pow(0.8, count_if(round(abs(o.close_price - b.close_price) * 50 - abs(b.close_price), 6) > 0))
           AS source_consensus
FROM current_vendor_bars b JOIN bases USING (symbol, source) JOIN current_vendor_bars o USING (symbol, trade_date)
GROUP BY ALL
