SELECT CASE WHEN NOT contains(lower(note), '~b/o') THEN 'no_buyout'
            WHEN currency IS NULL THEN 'unknown_currency'
            WHEN amount = -3 THEN 'bad_amount'
            ELSE 'overflow' END AS reason,
       regexp_replace(translate(note, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                      '[0-9]+', '#', 'g') AS note_shape,
       count(*) AS n, count(DISTINCT account_name) AS seller_count, min(seq) AS example_seq
FROM dedup_listings JOIN note_prices USING (seq)
WHERE note <> '' AND (price < 0 OR isinf(price))
GROUP BY ALL
