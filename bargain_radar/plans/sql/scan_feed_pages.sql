SELECT fetch_id, change_id, fetched_at, status, doc ->> 'next_change_id' AS next_change_id,
       CASE WHEN status = 'ok' THEN
           (SELECT count(*) FROM page_stashes s WHERE s.fetch_id = p.fetch_id) END AS stash_count,
       CASE WHEN status = 'ok' THEN
           (SELECT count(*) FROM flatten_stashes i WHERE i.fetch_id = p.fetch_id) END AS item_count
FROM checked_pages p
