"""Data sources and sinks: raw feeds, CSV files, databases and the warehouse."""
