SELECT sub_id, ts::DATE AS utc_day, count(*) AS alert_count,
       count(DISTINCT item_id) AS item_count, count(DISTINCT clean_name) AS name_count,
       first(seq ORDER BY price, ts, seq) AS cheapest_seq,
       first(clean_name ORDER BY price, ts, seq) AS cheapest_name,
       min(price) AS cheapest_price
FROM deal_alerts
GROUP BY ALL
