WITH priced AS (
    SELECT * FROM dedup_listings JOIN clean_item_names USING (seq) JOIN note_prices USING (seq)
    WHERE price >= 0 AND isfinite(price)
)
SELECT l.seq, l.ts, league, l.item_id, clean_name, l.price,
       count(*) AS n, avg(e.price) AS avg_price, stddev_pop(e.price) AS std_price
FROM priced l JOIN priced e USING (league, clean_name)
WHERE (e.ts, e.seq) <= (l.ts, l.seq) AND e.ts >= date_trunc('hour', l.ts) - INTERVAL 5 HOUR
  AND l.price > 0 AND l.price < 999
GROUP BY ALL
HAVING l.price <= avg_price - std_price + 1e-9
