WITH spellings AS (
    SELECT clean_name,
           translate(trim(regexp_replace(clean_name, '<<set:[^>]*>>', '', 'g'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_name,
           count(*) AS sighting_count, count(DISTINCT (item_name, type_line)) AS spelling_count
    FROM listings JOIN clean_item_names USING (seq)
    WHERE clean_name IS NOT NULL
    GROUP BY clean_name
)
SELECT *, count(*) OVER (PARTITION BY folded_name) - 1 AS sibling_count
FROM spellings
QUALIFY spelling_count > 1 OR sibling_count > 0
