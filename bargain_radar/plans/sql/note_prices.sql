WITH parts AS (
    SELECT seq, lower(note) AS lowered,
           regexp_replace(regexp_extract(note, '[0-9][^\r\n]*[\s\v]'), '[\s\v]+$', '') AS digits
    FROM listings
), readings AS (
    SELECT seq, lowered,
           CASE WHEN regexp_full_match(digits, '[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?[dDfF]?')
                THEN coalesce(TRY_CAST(rtrim(digits, 'dDfF') AS DOUBLE), 'infinity'::DOUBLE)
                WHEN lowered IS NOT NULL THEN -3 END AS amount,
           CASE WHEN contains(lowered, 'chaos') THEN 'chaos'
                WHEN contains(lowered, 'exa') THEN 'exa'
                WHEN contains(lowered, 'jeweller') THEN 'jeweller'
                WHEN contains(lowered, 'fusing') THEN 'fusing'
                WHEN contains(lowered, 'alchemy') THEN 'alchemy' END AS currency
    FROM parts
)
SELECT seq, amount, currency,
       CASE WHEN lowered IS NULL THEN NULL
            WHEN NOT contains(lowered, '~b/o') THEN -2
            WHEN currency = 'chaos' THEN amount
            WHEN currency = 'exa' THEN amount * 83
            WHEN currency = 'jeweller' THEN amount / 12
            WHEN currency = 'fusing' THEN amount / 2.9
            WHEN currency = 'alchemy' THEN amount / 2.5
            ELSE -1 END AS price
FROM readings
