SELECT sub_id, seq, ts, item_id, clean_name, price, avg_price, std_price, private_message
FROM bargain_listings
JOIN purchase_messages USING (seq)
JOIN usable_subscriptions ON regexp_matches(clean_name, name_pattern, 'i')
