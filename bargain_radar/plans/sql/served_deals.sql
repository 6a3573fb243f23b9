WITH known AS (
    SELECT * FROM stats_writes UNION ALL BY NAME SELECT * FROM stored_stats
), judged AS (
    SELECT item_id, c.ts, clean_name, price, avg_price, std_price
    FROM item_change_feed c JOIN known s USING (clean_name)
    WHERE price > 0 AND price < 999 AND (s.ts IS NULL OR s.ts <= c.ts)
    QUALIFY row_number() OVER (
        PARTITION BY item_id, c.ts
        ORDER BY s.ts DESC NULLS LAST, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT sub_id, judged.*
FROM judged JOIN usable_subscriptions ON regexp_matches(clean_name, name_pattern, 'i')
WHERE price <= avg_price - std_price + 1e-9 AND NOT isnan(avg_price - std_price)
  AND opened_at <= ts
