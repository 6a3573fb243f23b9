SELECT seq, s.ts, item_id, account_name, clean_name, price, n, avg_price, std_price
FROM running_price_stats s JOIN listings USING (seq)
WHERE price > 0 AND price < 999 AND price <= avg_price - std_price + 1e-9
