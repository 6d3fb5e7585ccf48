"""I/O for input tables, JSON landing files, versioned tables and shared scratch storage."""
