"""Generic DataFrame operators, independent of the inspection domain. Columns and durations are passed as arguments."""
