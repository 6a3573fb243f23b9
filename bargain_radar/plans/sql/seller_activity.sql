SELECT account_name, count(*) AS sighting_count,
       count(DISTINCT item_id) AS item_count, count(DISTINCT stash_id) AS stash_count,
       count(*) FILTER (seq IN (SELECT seq FROM market_listings)) AS market_count,
       count(*) FILTER (seq IN (SELECT seq FROM bargain_listings)) AS bargain_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM valid_sightings
GROUP BY account_name
