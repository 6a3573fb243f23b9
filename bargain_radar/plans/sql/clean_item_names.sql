SELECT seq,
       coalesce(nullif(regexp_extract(joined, '<<set:.+>><<set:.+>><<set:.+>>((?s:.*))', 1), ''),
                joined) AS clean_name
FROM (SELECT seq, item_name || ' ' || type_line AS joined FROM listings)
