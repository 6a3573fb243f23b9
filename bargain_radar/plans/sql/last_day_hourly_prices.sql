SELECT *, lag(actual_price) OVER (PARTITION BY clean_name ORDER BY hour_start) AS previous_price
FROM (
    SELECT clean_name, date_trunc('hour', ts) AS hour_start, exp(avg(ln(price))) AS actual_price
    FROM market_listings
    WHERE is_priced AND price > 0
    GROUP BY ALL
)
QUALIFY previous_price IS NOT NULL AND hour_start::DATE = max(hour_start::DATE) OVER ()
