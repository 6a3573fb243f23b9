WITH snapshots AS (
    SELECT fetch_id, stash_pos, stash_id, fetched_at,
           row_number() OVER (PARTITION BY stash_id ORDER BY fetched_at, fetch_id, stash_pos) AS nth
    FROM page_stashes
    WHERE stash_id IS NOT NULL
), held AS (
    SELECT s.stash_id, nth, item_id, note, true AS present
    FROM snapshots s JOIN snapshot_items USING (fetch_id, stash_pos)
)
SELECT fetch_id, stash_pos, item_id, stash_id, fetched_at,
       CASE WHEN earlier.present IS NULL THEN 'added'
            WHEN later.present IS NULL THEN 'removed'
            WHEN coalesce(earlier.note, '') <> coalesce(later.note, '') THEN 'repriced'
       END AS change_kind,
       earlier.note AS old_note, later.note AS new_note
FROM held later
FULL JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM held) earlier USING (stash_id, nth, item_id)
JOIN snapshots USING (stash_id, nth)
WHERE change_kind IS NOT NULL
