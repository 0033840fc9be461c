"""Publishing results: views, versioned stored tables, CSV export and audited appends.

Stored tables are written to a fresh version folder under ``<root>/<name>/`` and then
published under their name, so a rebuild fully replaces what readers see without deleting
or rewriting files a reader may still hold, and a failed write never leaves a half table.
Old versions stay until an operator deletes what :func:`old_versions` lists.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.paths import exists, subfolders
from tidemark.sources.raw import CSV_OPTIONS

WAREHOUSE_CONF = "tidemark.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    """Where stored tables live: ``tidemark.warehouse.dir`` if set, else Spark's warehouse.

    On a cluster the driver and all executors must share that folder.  A path without a
    remote scheme may be such a folder, mounted on every machine, so it is taken as it is.
    """
    return (spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result by name without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Store ``df`` as a new version of table ``name`` and publish it under that name.

    The name is a view in the session catalog over the version's files: other sessions read
    it too, and a rebuild replaces it in one step.  Returns the stored table, so later steps read the written rows instead of
    recomputing their lineage.
    """
    spark = df.sparkSession
    base = (root or warehouse_root(spark)).rstrip("/")
    path = f"{base}/{name}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


def latest_version(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The newest completely written version of table ``name``, or None."""
    base = f"{(root or warehouse_root(spark)).rstrip('/')}/{name}"
    for version in reversed(subfolders(spark, base)):
        if exists(spark, f"{base}/{version}/_SUCCESS"):
            return spark.read.parquet(f"{base}/{version}")
    return None


def old_versions(spark: SparkSession, name: str, root: str | None = None, keep: int = 1) -> list[str]:
    """Folders of all but the newest ``keep`` versions of table ``name``, oldest first.

    They can be deleted once no reader holds them; nothing is deleted here.
    """
    base = f"{(root or warehouse_root(spark)).rstrip('/')}/{name}"
    versions = [v for v in subfolders(spark, base) if v.startswith("v")]
    return [f"{base}/{v}" for v in versions[: max(0, len(versions) - keep)]]


def create_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` under ``path`` only if no finished load is there yet; return what is stored.

    Each load writes a folder of its own, so one that was interrupted does not count.
    """
    spark = df.sparkSession
    finished = [v for v in subfolders(spark, path) if exists(spark, f"{path}/{v}/_SUCCESS")]
    version = finished[0] if finished else new_version()
    if not finished:
        df.write.parquet(f"{path}/{version}")
    return spark.read.schema(df.schema).parquet(f"{path}/{version}")


def audited_append(
    df: DataFrame, target: str, loaded_at: dt.datetime | str | None = None
) -> tuple[DataFrame, int]:
    """Append ``df`` to the table at ``target``, stamping every row with one ``loaded_at``.

    The target is created when absent and earlier rows are never touched.  Returns the
    stamped batch and the number of rows appended, measured on the write itself.
    """
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = F.lit(str(loaded_at)).cast("timestamp_ntz")
    batch = df.withColumn("loaded_at", stamp)
    observation = Observation("audited_append")
    batch.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
    return batch, int(observation.get["rows"])


def csv_export(df: DataFrame, path: str) -> str:
    """Write headed CSV files to a new folder ``path``; no index column is added.

    Fields holding commas, quotes or line breaks are quoted with inner quotes doubled,
    NULL is an empty field and an empty string a quoted empty field.
    """
    (
        df.write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return path
