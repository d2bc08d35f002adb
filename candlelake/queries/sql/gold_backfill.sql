-- uses: moving_averages_macd, rsi_stochastic, bollinger_atr, volume_indicators, returns_and_risk
-- uses: momentum_quality_scores, market_beta, sector_strength, market_cap_weights
SELECT symbol, trade_date::VARCHAR AS date, trade_date::TIMESTAMP AS timestamp,
       if(open_price > 0, open_price::DOUBLE, close) AS open, high, low, close, volume, value::DOUBLE AS value,
       if(volume > 0, (high + low + close) / 3, close) AS vwap,
       returns_1d, returns_5d, b.returns_21d, returns_63d, returns_252d,
       sma_5, sma_10, sma_20, sma_50, sma_200, ema_12, ema_26, macd, macd_signal, macd_histogram,
       rsi_14, stoch_k, stoch_d, bb_upper, bb_middle, bb_lower, bb_width, bb_position,
       volatility_10d, volatility_30d, volatility_60d, atr_14,
       volume_sma_20, volume_ratio, money_flow_index, on_balance_volume,
       market_cap, enterprise_value, free_float_market_cap,
       vn_index_correlation_30d, vn30_weight, sector_relative_strength,
       beta_60d, beta_252d, sharpe_ratio_60d, max_drawdown_60d,
       momentum_score_1m, momentum_score_3m, momentum_score_6m, momentum_score_12m,
       b.quality_score, liquidity_score, volatility_score,
       year(trade_date)::INT AS year, month(trade_date)::INT AS month, day(trade_date)::INT AS day
FROM clean_bars b
JOIN moving_averages_macd USING (symbol, trade_date)
JOIN rsi_stochastic USING (symbol, trade_date)
JOIN bollinger_atr USING (symbol, trade_date)
JOIN volume_indicators USING (symbol, trade_date)
JOIN returns_and_risk USING (symbol, trade_date)
JOIN momentum_quality_scores USING (symbol, trade_date)
JOIN market_beta USING (symbol, trade_date)
JOIN sector_strength USING (symbol, trade_date)
JOIN market_cap_weights USING (symbol, trade_date)
