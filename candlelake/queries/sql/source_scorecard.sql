-- uses: current_vendor_bars
WITH expected AS (
    SELECT unnest(['SSI', 'VNDirect', 'TCBS']) AS source, trade_date, count(DISTINCT symbol) AS expected_bars
    FROM current_vendor_bars
    GROUP BY trade_date
), judged AS (
    SELECT b.source, trade_date, symbol,
           bool_or(round(abs(o.close_price - b.close_price) * 50 - abs(b.close_price), 6) > 0) AS on_price,
           bool_or(abs(o.volume - b.volume) * 20 > abs(b.volume)) AS on_volume
    FROM current_vendor_bars b JOIN current_vendor_bars o USING (symbol, trade_date)
    GROUP BY ALL
)
SELECT source, trade_date, expected_bars, count(symbol) AS bars, 1 - bars / expected_bars AS missing_share,
       (expected_bars - bars) * 50 > expected_bars AS too_sparse,
       count(*) FILTER (on_price) AS price_conflicts, count(*) FILTER (on_volume) AS volume_conflicts
FROM expected LEFT JOIN judged USING (source, trade_date)
GROUP BY source, trade_date, expected_bars
