"""Batch sources: Parquet tables, delimited text, libsvm, JDBC and catalog tables."""
