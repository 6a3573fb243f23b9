WITH latest AS (
    SELECT change_id, fetch_id, next_change_id,
           count(*) OVER (PARTITION BY change_id) AS fetch_count
    FROM scan_feed_pages
    QUALIFY status = 'ok' AND row_number() OVER (
        PARTITION BY change_id, status ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
)
SELECT *, next_change_id <> change_id AS advanced,
       next_change_id = change_id OR next_change_id NOT IN (SELECT change_id FROM latest)
           AS is_resume
FROM latest
