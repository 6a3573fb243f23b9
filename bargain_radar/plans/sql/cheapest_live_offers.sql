WITH last_seen AS (
    SELECT * FROM valid_sightings
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, seq DESC) = 1
        AND stash_id IS NOT NULL AND ts = max(ts) OVER (PARTITION BY stash_id)
)
SELECT league, clean_name,
       (row_number() OVER (PARTITION BY league, clean_name ORDER BY price, ts, seq))::INT
           AS offer_rank,
       seq, item_id, account_name, price,
       count(*) OVER (PARTITION BY league, clean_name) AS offer_count
FROM last_seen JOIN clean_item_names USING (seq) JOIN note_prices USING (seq)
WHERE price > 0 AND price < 999
QUALIFY offer_rank <= 5
