"""Reading the raw inputs with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources.schemas import RAW_SCHEMAS

# Options that make headed CSV round-trip exactly: quoted fields may span lines, inner
# quotes are doubled, white space is data, and times keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RawTables:
    users: DataFrame
    events: DataFrame
    subscriptions: DataFrame


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input (``raw_users``, ``raw_events`` or ``raw_subscriptions``)."""
    schema = RAW_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return csv_ingest(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawTables:
    return RawTables(
        users=read_raw(spark, data_dir, "raw_users", fmt),
        events=read_raw(spark, data_dir, "raw_events", fmt),
        subscriptions=read_raw(spark, data_dir, "raw_subscriptions", fmt),
    )


# Reading: an unquoted empty field is NULL and a quoted empty field ("") an empty string.
# The parser hands unquoted empties over as the null marker, so the marker must be a
# string that never occurs in data; NUL is used.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def csv_ingest(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed CSV; fields may be empty (NULL) or hold quoted JSON spanning lines.

    With no schema the types are inferred, which costs an extra pass over the data; pass
    the declared schema in production.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
