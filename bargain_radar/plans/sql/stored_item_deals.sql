SELECT item_id, clean_name, account_name, price, avg_price, std_price,
       coalesce(price <= threshold AND NOT isnan(threshold), false) AS below_threshold
FROM stored_items JOIN stored_stats USING (clean_name)
WHERE price > 0 AND price < 999
  AND price <= avg_price - std_price + 1e-9 AND NOT isnan(avg_price - std_price)
