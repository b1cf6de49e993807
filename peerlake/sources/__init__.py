"""Data sources and sinks: source tables, target tables and the export bucket."""
