WITH arrivals AS (
    SELECT 'inspections' AS feed, year(ingestion_timestamp) AS delivery_year, timestamp AS event_time, 35 AS days
    FROM {{valid_inspections}}
    UNION ALL
    SELECT 'labels', year(ingestion_timestamp), label_available_date, 1 FROM {{valid_verdicts}}
),
deliveries AS (
    SELECT feed, delivery_year, date_trunc('millisecond', max(event_time - to_days(days))) AS reached
    FROM arrivals
    GROUP BY ALL
),
watermarks AS (
    SELECT feed, delivery_year,
           (SELECT max(reached) FROM deliveries WHERE feed = d.feed AND delivery_year < d.delivery_year) AS watermark
    FROM deliveries AS d
)
SELECT feed, delivery_year, watermark,
       count(*) FILTER ((event_time <= watermark) IS NOT TRUE) AS kept_rows,
       count(*) FILTER (event_time <= watermark) AS dropped_rows
FROM arrivals JOIN watermarks USING (feed, delivery_year)
GROUP BY ALL
