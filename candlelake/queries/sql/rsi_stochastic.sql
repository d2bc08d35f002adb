-- uses: clean_bars
SELECT *, avg(stoch_k) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 2 PRECEDING) AS stoch_d
FROM (
    SELECT symbol, trade_date,
           100 - 100 / (1 + coalesce(avg(greatest(close - previous_close, 0)) OVER recent
                                     / nullif(avg(greatest(previous_close - close, 0)) OVER recent, 0), 100))
               AS rsi_14,
           coalesce(100 * (close - min(low) OVER recent)
                    / nullif(max(high) OVER recent - min(low) OVER recent, 0), 50) AS stoch_k
    FROM clean_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY bar ROWS 13 PRECEDING)
)
