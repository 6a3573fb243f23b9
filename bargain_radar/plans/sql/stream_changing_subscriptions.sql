SELECT sub_id, seq, ts, item_id, clean_name, price, avg_price, std_price, private_message
FROM bargain_listings
JOIN purchase_messages USING (seq)
JOIN subscription_spans
  ON epoch_us(opened_at) <= epoch_us(ts) AND coalesce(epoch_us(ts) < epoch_us(closed_at), true)
WHERE TRY(regexp_matches(clean_name, name_pattern, 'i'))
