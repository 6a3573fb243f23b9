SELECT *, (clean_name, type_count, account_name, x, y, note, icon, league, price, stash_name,
           private_message) AS content
FROM (SELECT * FROM item_writes UNION ALL BY NAME SELECT * FROM stored_items)
