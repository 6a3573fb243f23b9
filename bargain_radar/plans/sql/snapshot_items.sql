SELECT * FROM flatten_stashes
WHERE stash_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY item_pos = min(item_pos) OVER (PARTITION BY fetch_id, stash_pos, item_id)
