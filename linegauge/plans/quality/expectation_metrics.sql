SELECT rule_name, feed AS tag,
       count(*) FILTER (passed) AS passed_rows,
       count(*) FILTER (NOT passed) AS failed_rows,
       100 * passed_rows / count(*) AS pass_pct
FROM {{rule_checks}}
GROUP BY rule_name, feed
