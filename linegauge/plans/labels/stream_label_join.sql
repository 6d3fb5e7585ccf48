WITH accepted_inspections AS (FROM {{on_time_inspections}}),
accepted_verdicts AS (FROM {{on_time_verdicts}})
FROM {{matched_verdicts}}
