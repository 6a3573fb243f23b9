WITH fields AS (
    SELECT ts, doc, unnest(list_distinct(json_keys(doc))) AS field_name FROM listing_objects
)
SELECT field_name,
       CASE json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS record_count,
       count(*) / (SELECT count(doc) FROM listing_objects) AS record_share,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM fields
GROUP BY 1, 2
