"""Data sources and sinks: table directories, CSV files and the survey service."""
