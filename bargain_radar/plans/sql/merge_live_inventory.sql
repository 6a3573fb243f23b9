WITH latest AS (
    SELECT fetch_id, stash_pos FROM page_stashes
    QUALIFY row_number() OVER (
        PARTITION BY stash_id ORDER BY fetched_at DESC, fetch_id DESC, stash_pos DESC
    ) = 1
)
SELECT stash_id, item_id, fetch_id, fetched_at, account_name, league, type_line, note
FROM latest JOIN snapshot_items USING (fetch_id, stash_pos)
