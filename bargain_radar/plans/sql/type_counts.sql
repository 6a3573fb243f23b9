SELECT type_line, window_start, window_start + INTERVAL 6 HOUR AS window_end,
       count(*) AS type_count, last(seq ORDER BY ts, seq) AS last_seq
FROM market_windows
GROUP BY ALL
