-- uses: clean_bars
SELECT symbol, trade_date, avg(volume) OVER (traded ROWS 19 PRECEDING) AS volume_sma_20,
       if(volume_sma_20 > 0, round(volume / volume_sma_20, 12), 1) AS volume_ratio,
       CASE WHEN volume_ratio > 1.5 THEN 1 WHEN volume_ratio > 1 THEN 0.8
            WHEN volume_ratio > 0.5 THEN 0.6 ELSE 0.3 END::DOUBLE AS liquidity_score,
       (sum(coalesce(sign(close - previous_close), 0) * volume) OVER traded)::DOUBLE AS on_balance_volume,
       coalesce(100 * sum(if(change > 0, flow, 0)) OVER (traded ROWS 13 PRECEDING)
                / nullif(sum(if(change <> 0, flow, 0)) OVER (traded ROWS 13 PRECEDING), 0), 50)
           AS money_flow_index
FROM (
    SELECT *, (high + low + close) / 3 * volume AS flow,
           high_price + low_price + close_price
               - lag(high_price + low_price + close_price) OVER (PARTITION BY symbol ORDER BY bar) AS change
    FROM clean_bars
)
WINDOW traded AS (PARTITION BY symbol ORDER BY bar)
