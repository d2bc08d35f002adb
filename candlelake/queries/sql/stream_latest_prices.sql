-- uses: typed_messages
SELECT symbol, arg_max(coalesce(close_price, 0), arrival) AS latest_price,
       sum(coalesce(volume, 0))::BIGINT AS total_volume, count(*) AS tick_count
FROM typed_messages
WHERE is_sound AND message_type = 'tick' AND topic IN ('vn-market-ticks', 'vn-market-bars', 'vn-market-indices')
GROUP BY symbol
