"""All jobs and reports as ``(spark, folder)`` functions that run on a snapshot of the tables.

Jobs work on copies in the shared folder and never modify the snapshot, so these functions can also
be used to test a job before running it against production targets. Each module has a matching
``_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
