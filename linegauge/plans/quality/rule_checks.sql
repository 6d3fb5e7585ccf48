-- One row per input row and rule of its feed.
SELECT * EXCLUDE (results), unnest(map_keys(results)) AS rule_name, unnest(map_values(results)) IS TRUE AS passed
FROM {{rule_results}}
