SELECT seq, ts, type_line, window_start, type_count
FROM market_listings JOIN running_values_all_windows USING (seq)
WHERE window_start = date_trunc('hour', ts) - INTERVAL 5 HOUR
