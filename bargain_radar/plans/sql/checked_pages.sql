SELECT fetch_id, change_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       CASE WHEN page_text IS NULL OR regexp_full_match(page_text, '[\s\v]*') THEN 'empty'
            WHEN TRY(json_type(page_text)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN TRY(json_type(page_text, '$.next_change_id')) = 'VARCHAR'
             AND TRY(json_type(page_text, '$.stashes')) = 'ARRAY' THEN 'ok'
            ELSE 'incomplete' END AS status,
       CASE WHEN status = 'ok' THEN page_text END AS doc
FROM feed_pages
