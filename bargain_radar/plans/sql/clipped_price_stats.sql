WITH RECURSIVE remaining AS (
    SELECT clean_name, price, 0 AS removals FROM market_listings WHERE is_priced
    UNION ALL
    SELECT clean_name, price, removals + 1
    FROM (
        SELECT *, abs(price - avg(price) OVER same_name)
                  > 3 * stddev_pop(price) OVER same_name + 1e-9 * avg(price) OVER same_name AS far
        FROM remaining
        WINDOW same_name AS (PARTITION BY clean_name)
    )
    QUALIFY bool_or(far) OVER (PARTITION BY clean_name) AND NOT far
)
SELECT clean_name, max(count(*)) OVER (PARTITION BY clean_name) AS n, count(*) AS n_kept,
       removals AS round_count, avg(price) AS avg_price, stddev_pop(price) AS std_price
FROM remaining
GROUP BY clean_name, removals
QUALIFY removals = max(removals) OVER (PARTITION BY clean_name)
