"""Evaluation metrics for logged scores, per model version and split."""
