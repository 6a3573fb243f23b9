SELECT sub_id,
       (row_number() OVER (PARTITION BY sub_id ORDER BY a.ts DESC, seq DESC))::INT AS alert_rank,
       seq, a.ts, clean_name, price, private_message, icon
FROM deal_alerts a JOIN listings USING (seq)
QUALIFY alert_rank <= 10
