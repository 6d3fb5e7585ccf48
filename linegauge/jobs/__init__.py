"""Schedulable jobs. Each takes directories or tables and is safe to rerun."""
