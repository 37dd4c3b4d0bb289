"""clicklake: clickstream analytics on Spark.

Raw shop events land as CSV files (bronze), are typed, cleaned, deduplicated and
sessionized into day-partitioned Parquet (silver), and summarised into gold
tables: the conversion funnel, product/brand/category performance and activity
by weekday and hour.  Data-quality checks, run-log comparisons and streaming
sales windows complete the library.

Every transformation is a lazy ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst prunes columns, pushes filters into
the scans and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
