SELECT b.seq, item_id, b.clean_name, b.price, r.seq AS resale_seq, r.ts AS resale_ts,
       r.account_name AS resale_account, r.price AS resale_price, r.price / b.price AS price_ratio
FROM bargain_listings b JOIN market_listings r USING (item_id)
WHERE r.is_priced AND r.account_name <> b.account_name AND (r.ts, r.seq) > (b.ts, b.seq)
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY r.ts, r.seq) = 1
