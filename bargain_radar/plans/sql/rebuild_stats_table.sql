SELECT clean_name, seq, ts, window_start, n, avg_price, std_price, threshold
FROM running_price_stats
QUALIFY row_number() OVER (PARTITION BY clean_name ORDER BY ts DESC, seq DESC) = 1
