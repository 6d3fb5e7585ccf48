"""Training set validation, splitting and versioning."""
