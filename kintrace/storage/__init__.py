"""Storage backends for results: the shared file system, versioned Parquet tables and relational databases."""
