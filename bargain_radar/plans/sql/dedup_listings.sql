SELECT seq, ts, account_name, item_id, note, league
FROM valid_sightings s
WHERE NOT EXISTS (
    SELECT 1 FROM valid_sightings e
    WHERE e.account_name = s.account_name AND e.item_id = s.item_id AND e.note_key = s.note_key
      AND (e.ts, e.seq) < (s.ts, s.seq) AND e.pane >= s.pane - INTERVAL 15 MINUTE
)
