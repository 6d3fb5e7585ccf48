FROM {{valid_verdicts}} WHERE ingestion_timestamp <= label_available_date + INTERVAL 1 DAY
