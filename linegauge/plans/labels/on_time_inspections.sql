FROM {{valid_inspections}} WHERE ingestion_timestamp <= timestamp + INTERVAL 35 DAYS
