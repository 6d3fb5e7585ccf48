"""Reference dates for dataset splits, refreshes and monitoring."""

from datetime import date

from linegauge.operators.splits import SplitWindows

# The first dataset version trains through 2022, validates on 2023 and tests on everything later.
INITIAL_SPLIT_WINDOWS = SplitWindows(
    train_end=date(2022, 12, 31), validation_end=date(2023, 12, 31)
)

# Dates of the table refreshes before the current one, oldest first.
PREVIOUS_REFRESH_DATES = (date(2024, 1, 1), date(2025, 1, 1))
LAST_REFRESH_DATE = PREVIOUS_REFRESH_DATES[-1]

# Date of the most recent ingestion of landed files.
LAST_INGESTION_DATE = date(2025, 6, 1)

# Monitoring compares every later month against this year.
BASELINE_YEAR = 2024
