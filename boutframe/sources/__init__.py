"""Data sources and sinks: input tables, output tables, CSV files and the web."""
