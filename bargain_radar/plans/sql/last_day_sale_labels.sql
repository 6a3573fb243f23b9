WITH republished AS (
    SELECT seq, m.ts, m.item_id, stash_id,
           (SELECT min(v.ts) FROM valid_sightings v WHERE v.stash_id = l.stash_id AND v.ts > m.ts)
               AS next_ts
    FROM market_listings m JOIN listings l USING (seq)
    WHERE is_priced
)
SELECT seq, NOT EXISTS (
           SELECT 1 FROM valid_sightings v
           WHERE v.stash_id = r.stash_id AND v.ts = r.next_ts AND v.item_id = r.item_id
       ) AS is_gone
FROM republished r
WHERE next_ts IS NOT NULL
QUALIFY ts::DATE = max(ts::DATE) OVER ()
