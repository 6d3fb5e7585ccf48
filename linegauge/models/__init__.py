"""Preprocessing, training, scoring and persistence for the defect model."""
