-- uses: clean_bars
SELECT symbol, trade_date, volume, move, avg(volume) OVER earlier AS usual_volume,
       coalesce(round(abs(move), 12) > 0.15, false) AS price_jump, volume < 100 AS thin_volume,
       coalesce(usual_volume > 0 AND volume * least(bar - 1, 20) > 10 * sum(volume) OVER earlier, false)
           AS volume_spike
FROM clean_bars
WINDOW earlier AS (PARTITION BY symbol ORDER BY bar ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY price_jump OR thin_volume OR volume_spike
