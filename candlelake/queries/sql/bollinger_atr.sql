-- uses: clean_bars
SELECT symbol, trade_date, middle + 2 * deviation AS bb_upper, middle AS bb_middle,
       middle - 2 * deviation AS bb_lower, (bb_upper - bb_lower) / middle AS bb_width,
       if(deviation > 0, (close - bb_lower) / (bb_upper - bb_lower), 0.5) AS bb_position, atr_14
FROM (
    SELECT symbol, trade_date, close, avg(close) OVER recent AS middle,
           if(min(close) OVER recent = max(close) OVER recent, 0, 1) * stddev_samp(close) OVER recent
               AS deviation,
           avg(greatest(high - low, abs(high - previous_close), abs(low - previous_close)))
               FILTER (bar > 1) OVER (banded ROWS 13 PRECEDING) AS atr_14
    FROM clean_bars
    WINDOW banded AS (PARTITION BY symbol ORDER BY bar), recent AS (banded ROWS 19 PRECEDING)
)
