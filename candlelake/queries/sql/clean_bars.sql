-- The daily bars with a positive close, repaired, numbered and scored. The _price columns stay exact.
SELECT *, close_price::DOUBLE AS close, high_price::DOUBLE AS high, low_price::DOUBLE AS low,
       row_number() OVER series AS bar,
       lag(close_price::DOUBLE) OVER series AS previous_close,
       close_price::DOUBLE / lag(close_price::DOUBLE) OVER series - 1 AS move,
       close_price::DOUBLE / lag(close_price::DOUBLE, 21) OVER series - 1 AS returns_21d,
       (0.4 + 0.4 * if(open_price > 0 AND open_price NOT BETWEEN low_price AND high_price, 0.5, 1)
            + 0.2 * CASE WHEN data_source IN ('SSI', 'VNDirect') THEN 1
                         WHEN data_source = 'TCBS' THEN 0.9 ELSE 0.7 END)::DOUBLE AS quality_score
FROM (
    SELECT * REPLACE (
        if(high_price > close_price, high_price, close_price) AS high_price,
        if(low_price > 0 AND low_price < close_price, low_price, close_price) AS low_price,
        if(volume > 0, volume, 0) AS volume
    )
    FROM daily_prices
    WHERE close_price > 0
)
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
