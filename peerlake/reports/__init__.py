"""Read-only reports on the source tables, the warehouse and the bucket."""
