WITH accepted_inspections AS (FROM {{valid_inspections}}),
accepted_verdicts AS (FROM {{valid_verdicts}})
FROM {{matched_verdicts}}
