"""ridelake: trip-record warehousing, interval loads, quality checks and
event-time stream windows, written as Spark DataFrame jobs.

Subpackages:

* ``functions`` -- column expressions (safe casts, surrogate keys, durations).
* ``sources``   -- readers and loaders for Parquet, CSV, JSON pages and JDBC.
* ``operators`` -- DataFrame-to-DataFrame steps (staging, cleaning, facts,
  marts, analytics, quality checks) and the table load strategies.
* ``plans``     -- end-to-end jobs that bind the operators to named input
  tables under a root folder.
* ``streaming`` -- message publishing and decoding, windowed aggregations and
  keyed upsert sinks on Structured Streaming.
"""

__version__ = "0.1.0"
