SELECT rule_name, ingestion_timestamp::DATE AS ingestion_date, feed AS tag,
       count(*) FILTER (passed) AS passed_rows,
       count(*) FILTER (NOT passed) AS failed_rows
FROM {{rule_checks}}
GROUP BY ALL
