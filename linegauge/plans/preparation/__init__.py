"""Feature preprocessing steps that convert table columns to model inputs."""
