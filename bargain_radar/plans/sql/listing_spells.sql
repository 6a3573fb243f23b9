WITH numbered AS (
    SELECT *, count(*) FILTER (seq IN (SELECT seq FROM dedup_listings))
              OVER (PARTITION BY account_name, item_id, note_key ORDER BY ts, seq) AS spell
    FROM valid_sightings
)
SELECT first(seq ORDER BY ts, seq) AS seq, account_name, item_id,
       first(note ORDER BY ts, seq) AS note, min(ts) AS first_ts,
       last(seq ORDER BY ts, seq) AS last_seq, max(ts) AS last_ts, count(*) AS sighting_count
FROM numbered
GROUP BY account_name, item_id, note_key, spell
