WITH settings AS (
    SELECT sigmas, unnest([1, 2, 5, 10, 30]) AS min_count
    FROM (SELECT unnest([0.5, 1, 1.5, 2, 3])::DOUBLE AS sigmas)
)
SELECT sigmas, min_count, count(seq) AS hit_count, count(DISTINCT clean_name) AS name_count,
       avg(price / avg_price) AS mean_price_ratio
FROM settings LEFT JOIN running_price_stats
  ON price > 0 AND price < 999 AND n >= min_count AND price <= avg_price - sigmas * std_price + 1e-9
GROUP BY ALL
