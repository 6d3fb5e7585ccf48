"""Data quality reports on rejected records and rule violations."""
