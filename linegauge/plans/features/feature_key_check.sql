SELECT machine_id, timestamp, count(*) AS event_rows, count(DISTINCT unit_id) AS distinct_units
FROM {{delayed_label_join}}
GROUP BY ALL
HAVING count(*) > 1
