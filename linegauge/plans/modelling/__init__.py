"""Model training, selection and promotion."""
