SELECT account_name, item_id, note_key, window_start,
       count(*) AS n, last(seq ORDER BY ts, seq) AS last_seq
FROM sighting_windows
GROUP BY ALL
