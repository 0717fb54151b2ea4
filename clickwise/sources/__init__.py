"""Table schemas, strict Parquet readers, CSV round trips and Parquet sinks."""
