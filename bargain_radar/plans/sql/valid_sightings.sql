SELECT *, coalesce(note, '') AS note_key, time_bucket(INTERVAL 5 MINUTE, ts) AS pane
FROM utc_listings
WHERE item_id IS NOT NULL AND account_name IS NOT NULL AND league IS NOT NULL
  AND item_name IS NOT NULL AND type_line IS NOT NULL
