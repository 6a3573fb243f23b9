SELECT seq, m.ts, m.item_id, clean_name, type_count, m.account_name, x, y, m.note, icon, m.league,
       price, stash_name, private_message
FROM market_listings m
JOIN listings USING (seq)
JOIN running_type_counts USING (seq)
JOIN purchase_messages USING (seq)
WHERE isfinite(price)
