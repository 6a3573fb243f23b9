SELECT seq, ts, clean_name, price, window_start, n, avg_price, std_price,
       avg_price - 2 * std_price AS threshold
FROM market_listings JOIN running_values_all_windows USING (seq)
WHERE is_priced AND window_start = date_trunc('hour', ts) - INTERVAL 5 HOUR
