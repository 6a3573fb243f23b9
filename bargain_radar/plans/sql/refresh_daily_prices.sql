SELECT clean_name, ts::DATE AS utc_day, count(*) AS n, avg(price) AS avg_price,
       stddev_pop(price) AS std_price, min(price) AS min_price, max(price) AS max_price
FROM market_listings
WHERE is_priced
GROUP BY ALL
