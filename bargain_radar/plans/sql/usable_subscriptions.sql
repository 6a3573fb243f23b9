SELECT sub_id, s.name_pattern, make_timestamp(epoch_us(opened_at)) AS opened_at
FROM subscriptions s JOIN validate_subscriptions USING (sub_id)
WHERE status = 'ok'
