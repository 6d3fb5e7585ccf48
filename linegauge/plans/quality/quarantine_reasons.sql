SELECT feed, unit_id, event_time, ingestion_timestamp, source_file,
       len(broken) AS failed_count, array_to_string(list_sort(broken), ',') AS failed_rules
FROM (SELECT *, [rule.key FOR rule IN map_entries(results) IF rule.value IS NOT TRUE] AS broken FROM {{rule_results}})
WHERE len(broken) > 0
