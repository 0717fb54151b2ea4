"""clickwise: batch and streaming analytics for ad-serving logs and taxi trips on Spark.

Every operator is a plain function from DataFrames to a lazy DataFrame built only
from Spark SQL built-ins and MLlib, so Catalyst prunes columns, pushes filters to
the Parquet scan and plans partial (map-side) aggregation on its own.

Subpackages:
  sources    declared table schemas, strict readers, CSV and Parquet sinks
  functions  shared column expressions (event kinds, CTR, revenue, local time,
             rounding) and distributed exact percentiles
  operators  the reports: ad traffic, CTR, revenue, log anomalies, features,
             approximate summaries, trips, data quality
  ml         feature assembly, model tuning, evaluation, clustering, classifiers
  plans      runnable jobs over a folder of tables: one function per report,
             plus the write-and-read-back jobs
  streaming  incremental versions of the daily reports with checkpointed state
"""

__version__ = "0.1.0"
