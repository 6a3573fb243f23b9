WITH marked AS (
    SELECT *, (account_name, price) IS DISTINCT FROM
              lag((account_name, price)) OVER (PARTITION BY item_id ORDER BY ts, seq) AS opens
    FROM market_listings
    WHERE is_priced
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY item_id ORDER BY ts, seq))::INT AS version_no
    FROM marked
), versions AS (
    SELECT item_id, version_no, account_name, price,
           first(seq ORDER BY ts, seq) AS seq, min(ts) AS valid_from, count(*) AS listing_count
    FROM numbered
    GROUP BY ALL
)
SELECT item_id, version_no, seq, account_name, price, lag(price) OVER history AS previous_price,
       valid_from, lead(valid_from) OVER history AS valid_to, listing_count
FROM versions
WINDOW history AS (PARTITION BY item_id ORDER BY version_no)
