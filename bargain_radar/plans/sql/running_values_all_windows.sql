SELECT seq, window_start,
       count(*) OVER (PARTITION BY type_line, window_start ORDER BY ts, seq) AS type_count,
       CASE WHEN is_priced THEN count(*) OVER name_so_far END AS n,
       avg(CASE WHEN is_priced THEN price END) OVER name_so_far AS avg_price,
       stddev_pop(CASE WHEN is_priced THEN price END) OVER name_so_far AS std_price
FROM market_windows
WINDOW name_so_far AS (PARTITION BY clean_name, is_priced, window_start ORDER BY ts, seq)
