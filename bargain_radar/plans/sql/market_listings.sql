SELECT seq, d.ts, d.item_id, d.account_name, d.league, type_line, d.note,
       clean_name, currency, price, price >= 0 AND isfinite(price) AS is_priced
FROM dedup_listings d
JOIN listings USING (seq)
JOIN clean_item_names USING (seq)
JOIN note_prices USING (seq)
WHERE currency IS NOT NULL AND contains(d.league, 'Standard')
