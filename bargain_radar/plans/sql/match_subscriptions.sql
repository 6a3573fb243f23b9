SELECT sub_id, item_id, clean_name, price
FROM stored_items JOIN usable_subscriptions ON regexp_matches(clean_name, name_pattern, 'i')
WHERE price > 0 AND price < 999
