-- The market points with NaN read as null.
SELECT * EXCLUDE (open_price, high_price, low_price, close_price, value, bid_price, ask_price),
       if(isnan(COLUMNS('_price$|^value$')), NULL, COLUMNS('_price$|^value$'))
FROM market_points
