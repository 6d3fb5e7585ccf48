-- Per month of inspection, the sorted delays in days of all later verdicts of the same unit.
SELECT date_trunc('month', timestamp)::DATE AS month_start,
       list_sort(list((epoch_us(label_available_date) - epoch_us(timestamp)) / 86400e6)) AS delays
FROM {{valid_inspections}} JOIN {{valid_verdicts}} USING (unit_id)
WHERE label_available_date > timestamp
GROUP BY ALL
