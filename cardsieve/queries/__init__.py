"""Built-in queries, each a function that takes a SparkSession and a dataset directory.

Queries never modify the dataset. Any writes go to a new warehouse in the shared scratch
directory. Each `*_sql` module provides the DuckDB SQL equivalents of its sibling's queries.
"""
