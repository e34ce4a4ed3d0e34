"""Data I/O: stored tables, input CSV files, in-memory rows and output folders."""
