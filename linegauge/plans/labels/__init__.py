"""Joins between inspections and lab result labels, and match quality metrics."""
