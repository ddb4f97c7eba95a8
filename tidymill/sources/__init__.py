"""I/O helpers for CSV files, tables and the shared scratch folder."""
