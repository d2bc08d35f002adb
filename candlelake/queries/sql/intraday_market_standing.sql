-- uses: clean_points, share_counts, intraday_beta
-- Every point against the latest point of each of its peers, and every day against the symbol's earlier days.
WITH ticks AS (
    SELECT symbol, data_timestamp, coalesce(sector, 'Other') AS peers, coalesce(is_vn30, false) AS member,
           close_price * coalesce(shares, 1000000) AS cap,
           close_price / lag(close_price, 21) OVER (PARTITION BY symbol ORDER BY data_timestamp) - 1 AS gain
    FROM clean_points LEFT JOIN listings USING (symbol) LEFT JOIN share_counts USING (symbol)
), meetings AS (
    SELECT ticks.*, others.symbol AS other
    FROM ticks JOIN (SELECT DISTINCT symbol, peers, member FROM ticks) others
        ON others.peers = ticks.peers OR (others.member AND ticks.member)
), standings AS (
    SELECT own.symbol, own.data_timestamp, own.data_timestamp::DATE AS trade_date,
           if(own.member, own.cap / sum(latest.cap) FILTER (latest.member), 0) AS vn30_weight,
           (1 + own.gain) / (1 + avg(latest.gain) FILTER (latest.peers = own.peers)) AS sector_relative_strength
    FROM meetings own
    ASOF JOIN ticks latest ON latest.symbol = own.other AND own.data_timestamp >= latest.data_timestamp
    GROUP BY own.symbol, own.data_timestamp, own.member, own.cap, own.gain
), market_days AS (
    SELECT trade_date, avg(market_covariance) AS variance
    FROM intraday_beta SEMI JOIN (FROM listings WHERE is_vn30) USING (symbol)
    GROUP BY ALL
), pooled AS (
    SELECT symbol, trade_date,
           sum(market_covariance) OVER quarterly AS xy_60, sum(variance) OVER quarterly AS xx_60,
           sum(market_covariance) OVER yearly AS xy_252, sum(variance) OVER yearly AS xx_252,
           sum(market_covariance) OVER monthly AS xy, sum(variance) OVER monthly AS xx,
           sum(realized_variance) OVER monthly AS yy
    FROM intraday_beta JOIN market_days USING (trade_date)
    WINDOW monthly AS (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING),
           quarterly AS (PARTITION BY symbol ORDER BY trade_date ROWS 59 PRECEDING),
           yearly AS (PARTITION BY symbol ORDER BY trade_date ROWS 251 PRECEDING)
)
SELECT standings.symbol, data_timestamp, vn30_weight, sector_relative_strength,
       if(xx_60 > 1e-12, xy_60 / xx_60, NULL) AS beta_60d, if(xx_252 > 1e-12, xy_252 / xx_252, NULL) AS beta_252d,
       if(xx > 1e-12 AND yy > 1e-12, greatest(-1, least(1, xy / sqrt(xx * yy))), NULL) AS vn_index_correlation_30d
FROM standings ASOF LEFT JOIN pooled ON pooled.symbol = standings.symbol AND standings.trade_date > pooled.trade_date
