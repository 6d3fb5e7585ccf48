"""Scoring and model documentation for the stored champion model."""
