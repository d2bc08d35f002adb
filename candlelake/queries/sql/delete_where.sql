SELECT * FROM daily_prices WHERE close_price > 0 AND coalesce(data_quality_score, 1) >= 0.5
