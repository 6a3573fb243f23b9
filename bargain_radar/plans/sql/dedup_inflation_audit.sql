WITH literal AS (
    SELECT clean_name, count(*) AS n_literal, avg(price) AS avg_literal,
           count(DISTINCT seq) FILTER (seq NOT IN (SELECT seq FROM dedup_listings)) AS leaked_count
    FROM dedup_per_window
    JOIN listings USING (seq)
    JOIN clean_item_names USING (seq)
    JOIN note_prices USING (seq)
    WHERE contains(league, 'Standard') AND price >= 0 AND isfinite(price)
    GROUP BY clean_name
), intended AS (
    SELECT clean_name, count(*) AS n, avg(price) AS avg_once
    FROM market_listings
    WHERE is_priced
    GROUP BY clean_name
)
SELECT literal.*, coalesce(n, 0) AS n_once, avg_once
FROM literal LEFT JOIN intended USING (clean_name)
