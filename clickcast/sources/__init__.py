"""I/O for tables, CSV files, models, run logs and shared scratch space."""
