"""Incremental maintenance of the daily reports while the logs stream in.

Sources are folders of Parquet files read with a declared schema in arrival
order.  Running totals live in Spark's checkpointed state store (update output
mode, no watermark, so late rows for old days still update them); each
micro-batch upserts the changed rows into a Parquet target partitioned by day.
The upsert writes absolute values, so replaying a batch after a failure gives
the same target.  Stopping and restarting with the same checkpoint continues
where the last committed batch ended.
"""
