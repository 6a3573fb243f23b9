SELECT sub_id, name_pattern,
       CASE WHEN name_pattern IS NULL THEN 'missing'
            WHEN TRY(regexp_matches('', name_pattern)) IS NULL THEN 'invalid'
            ELSE 'ok' END AS status
FROM subscriptions
