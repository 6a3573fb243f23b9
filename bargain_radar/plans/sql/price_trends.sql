SELECT clean_name, count(*) AS n,
       exp(regr_slope(ln(price), epoch_us(ts) / 86400e6)) AS daily_factor,
       exp(avg(ln(price))) AS typical_price
FROM market_listings
WHERE is_priced AND price > 0
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT date_trunc('hour', ts)) >= 3
