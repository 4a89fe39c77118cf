"""Data sources and sinks: directories, catalog tables, CSV files and external databases."""
