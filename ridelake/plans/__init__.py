"""End-to-end jobs.

Every job takes a ``SparkSession`` and the root folder that holds the input
tables (one ``<name>.parquet`` per table) and returns a ``DataFrame``.  Jobs
that load tables write them below the session's shared folder and return the
table read back.
"""
