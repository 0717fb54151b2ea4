"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one ``<table>.parquet`` per table.  Report
jobs are lazy; jobs that write output (training sets, models, exports, clean
tables, streams) put it in a fresh folder under ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""
