"""Ingestion of landing files into raw, clean, quarantine and spine tables."""
