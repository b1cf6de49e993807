"""Jobs that modify stored tables or the bucket, and the ordering of their writes."""
