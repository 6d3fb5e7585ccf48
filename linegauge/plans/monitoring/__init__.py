"""Drift and model performance monitoring."""
