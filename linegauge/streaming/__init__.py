"""Structured Streaming steps. Each run processes new data since its checkpoint and then stops."""
