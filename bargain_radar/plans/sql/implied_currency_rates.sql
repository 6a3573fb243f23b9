WITH medians AS (
    SELECT ts::DATE AS utc_day, clean_name, m.currency, median(amount) AS amount
    FROM market_listings m JOIN note_prices USING (seq)
    WHERE is_priced AND m.price > 0
    GROUP BY ALL
)
SELECT utc_day, other.currency, count(*) AS name_count,
       median(base.amount / other.amount) AS implied_rate,
       CASE other.currency WHEN 'exa' THEN 83 WHEN 'jeweller' THEN 1 / 12
                           WHEN 'fusing' THEN 1 / 2.9 WHEN 'alchemy' THEN 1 / 2.5 END AS fixed_rate
FROM medians base JOIN medians other USING (utc_day, clean_name)
WHERE base.currency = 'chaos' AND other.currency <> 'chaos'
GROUP BY ALL
