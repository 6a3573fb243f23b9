WITH RECURSIVE ends AS (
    SELECT change_id, change_id AS end_change_id, next_change_id AS resume_cursor, 0::BIGINT AS hops
    FROM page_cursors
    WHERE is_resume
    UNION ALL
    SELECT p.change_id, end_change_id, resume_cursor, hops + 1
    FROM ends JOIN page_cursors p ON p.next_change_id = ends.change_id
    WHERE NOT p.is_resume
)
SELECT change_id, end_change_id, resume_cursor, hops
FROM page_cursors LEFT JOIN ends USING (change_id)
