"""Loading tables that were delivered in another form than the declared one.

The strict readers refuse such a table.  ``read_converted`` takes it: columns are found
by name, whatever their case and order, and every value is converted to the declared
type exactly or the job fails.  No value is rounded, cut or turned into NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.sources.schemas import TABLES
from clickwise.sources.tables import SchemaMismatch

_MICROS = 1_000_000
_OFFSET = re.compile(r"([+-])(\d\d):([0-5]\d)")
_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMBERS = (*_INTEGERS, T.FloatType, T.DoubleType, T.DecimalType)


def offset_seconds(offset: str) -> int:
    """Seconds that an offset such as ``+03:00`` is ahead of UTC."""
    parts = _OFFSET.fullmatch(offset)
    if not parts:
        raise ValueError(f"{offset!r} is not a UTC offset such as '+03:00'")
    return int(parts[1] + "1") * (int(parts[2]) * 3600 + int(parts[3]) * 60)


def _instant(wall_clock: Column, offset: str) -> Column:
    """The instant at which clocks at a UTC offset show ``wall_clock``, a timestamp without a zone.

    It is put together from the clock's fields, because casts and interval arithmetic would
    read it in the session's zone.
    """
    seconds = F.unix_date(wall_clock.cast("date")).cast("long") * 86_400 + F.hour(wall_clock) * 3600 + F.minute(wall_clock) * 60
    second = F.date_part(F.lit("SECOND"), wall_clock)  # a decimal with microseconds
    return F.timestamp_micros((seconds - offset_seconds(offset)) * _MICROS + (second * _MICROS).cast("long"))


def _wanted(value: Column, given: T.DataType, declared: T.DataType, offset: str) -> tuple[Column, Column] | None:
    """The converted value and whether it stands for the same as the given one; None if the types don't go together."""
    if isinstance(given, T.TimestampNTZType) and isinstance(declared, T.TimestampType):
        return _instant(value, offset), F.lit(True)
    if isinstance(given, T.StringType) and isinstance(declared, (*_NUMBERS, T.DateType)):
        made = value.try_cast(declared)
        if isinstance(declared, T.DecimalType):  # a cast would round digits that the type has no room for
            return made, made == value.try_cast(T.DecimalType(38, 18))
        return made, made.isNotNull()
    if isinstance(given, _NUMBERS) and isinstance(declared, _NUMBERS):
        made = value.try_cast(declared)
        return made, made.try_cast(given).eqNullSafe(value)
    return None


def converted(df: DataFrame, schema: T.StructType, utc_offset: str = "+03:00", name: str = "table") -> DataFrame:
    """``df`` in the form that ``schema`` declares.

    Columns match by name without regard to case; further columns are left out.  Numbers
    convert to any number type that holds them exactly, text to numbers and dates, and
    times without a zone to the instants at which clocks at ``utc_offset`` show them,
    whatever the session's zone.  A missing column, two columns whose names differ only in
    case, or types that don't go together raise ``SchemaMismatch`` at once.  A value that
    doesn't fit its type fails the job when it is read.
    """
    found: dict[str, list[T.StructField]] = {}
    for field in df.schema.fields:
        found.setdefault(field.name.lower(), []).append(field)
    columns, problems = [], []
    for field in schema.fields:
        given = found.get(field.name.lower(), [])
        if len(given) != 1:
            problems.append(f"missing column {field.name}" if not given else f"columns {', '.join(g.name for g in given)} differ only in case")
            continue
        value = F.col("`" + given[0].name.replace("`", "``") + "`")
        if given[0].dataType != field.dataType:
            wanted = _wanted(value, given[0].dataType, field.dataType, utc_offset)
            if wanted is None:
                problems.append(f"column {field.name} is {given[0].dataType.simpleString()}, which doesn't convert to {field.dataType.simpleString()}")
                continue
            made, fits = wanted
            message = F.concat(F.lit(f"{name}.{field.name}: "), value.cast("string"), F.lit(f" is no {field.dataType.simpleString()}"))
            value = F.when(value.isNull() | fits, made).otherwise(F.raise_error(message).cast(field.dataType))
        columns.append(value.alias(field.name))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*columns)


def read_converted(spark: SparkSession, path: str, name: str, utc_offset: str = "+03:00") -> DataFrame:
    """Load the Parquet delivery at ``path`` as declared table ``name``; see ``converted``."""
    return converted(spark.read.parquet(path), TABLES[name], utc_offset, name)
