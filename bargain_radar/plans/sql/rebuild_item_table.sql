SELECT item_id, * EXCLUDE (item_id)
FROM enriched_listings
WHERE isfinite(price)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, seq DESC) = 1
