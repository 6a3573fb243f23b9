SELECT clean_name, window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS n,
       avg(price) AS avg_price, stddev_pop(price) AS std_price,
       avg(price) - 2 * stddev_pop(price) AS threshold
FROM market_windows
WHERE is_priced
GROUP BY ALL
