"""Strict Parquet readers for the declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickwise.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame:
    """Read Parquet at ``path``, check it against ``schema`` and select its columns.

    Only file footers are read to check the schema.  The returned DataFrame is
    lazy; later projections and filters still reach the scan.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, name)
    return df.select(*[field.name for field in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the declared tables from a folder of tables."""
    return read_declared(spark, table_path(tables_dir, name), TABLES[name], name)


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """A named table or view from the session catalog, checked against declared table ``name``."""
    schema = TABLES[name]
    df = spark.table(table)
    check_schema(df.schema, schema, table)
    return df.select(*[field.name for field in schema.fields])
