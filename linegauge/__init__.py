"""Defect prediction on Apache Spark for production lines whose lab labels arrive weeks late."""

__version__ = "0.1.0"
