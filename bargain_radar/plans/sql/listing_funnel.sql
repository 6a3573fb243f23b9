WITH outcomes AS (
    SELECT date_trunc('hour', ts) AS hour_start,
           CASE WHEN seq NOT IN (SELECT seq FROM valid_sightings) THEN 'invalid'
                WHEN seq NOT IN (SELECT seq FROM dedup_listings) THEN 'repeat'
                WHEN currency IS NULL THEN 'no_currency'
                WHEN NOT contains(league, 'Standard') THEN 'other_league'
                WHEN price < 0 OR isinf(price) THEN 'unpriced'
                WHEN price = 0 OR price >= 999 THEN 'out_of_band'
                WHEN seq IN (SELECT seq FROM bargain_listings) THEN 'bargain'
                ELSE 'no_deal' END AS outcome
    FROM utc_listings JOIN note_prices USING (seq)
)
SELECT hour_start, outcome, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share
FROM outcomes
GROUP BY hour_start, outcome
