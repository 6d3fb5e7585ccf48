SELECT dimension, group_value, rule_name,
       count(*) FILTER (NOT passed) AS failed_rows,
       count(*) AS group_rows,
       failed_rows / group_rows AS failure_rate
FROM {{rule_checks}} UNPIVOT INCLUDE NULLS (group_value FOR dimension IN (machine_id, supplier_id))
WHERE feed = 'inspections'
GROUP BY dimension, group_value, rule_name
HAVING failed_rows > 0
