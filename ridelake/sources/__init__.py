"""Readers and loaders: Parquet, CSV, landed JSON pages and JDBC."""
