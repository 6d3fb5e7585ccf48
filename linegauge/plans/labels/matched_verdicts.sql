-- Each row of `accepted_inspections` with the `accepted_verdicts` of the following 35 days.
SELECT i.*, v.is_defective, v.label_available_date
FROM accepted_inspections AS i
LEFT JOIN accepted_verdicts AS v
    ON v.unit_id = i.unit_id
    AND v.label_available_date > i.timestamp
    AND v.label_available_date <= i.timestamp + INTERVAL 35 DAYS
