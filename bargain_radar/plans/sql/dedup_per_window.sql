SELECT seq, window_start, ts, account_name, item_id, note
FROM sighting_windows
QUALIFY row_number() OVER (
    PARTITION BY account_name, item_id, note_key, window_start ORDER BY ts, seq
) = 1
