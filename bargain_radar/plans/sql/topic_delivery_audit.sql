WITH deliveries AS (
    SELECT 'listing_records' AS topic_name, msg_partition, msg_offset, ts FROM listing_records
    UNION ALL SELECT 'enriched_records', msg_partition, msg_offset, ts FROM enriched_records
    UNION ALL SELECT 'stats_records', msg_partition, msg_offset, ts FROM stats_records
), steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER sent AS step, ts < lag(ts) OVER sent AS backdated
    FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)
    WINDOW sent AS (PARTITION BY topic_name, msg_partition ORDER BY msg_offset)
)
SELECT topic_name, msg_partition, sum(copies)::BIGINT AS row_count, count(*) AS record_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gap_count, coalesce(sum(step - 1), 0)::BIGINT AS missing_count,
       count(*) FILTER (backdated) AS backdated_count
FROM steps
GROUP BY ALL
