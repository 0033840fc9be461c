"""Removing lines that many documents share, without moving text to find them.

Long lines are reduced to 128-bit hashes.  The hashes are range-partitioned and sorted by
document, latest first, so that the first row of a hash names the document that keeps the
line.  Each document then gets the runs of lines it loses, and its text is joined to them
once.

A line that a large share of all documents holds would fill one task.  Its documents are
therefore dealt over as many groups as there are shuffle partitions and summed up per
group first; only those sums meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import ASCII_SPACE, ascii_lower, let, text_or_empty

MIN_LINE_LENGTH = 40
MIN_DOCUMENTS = 5


def shared_line_runs(
    docs: DataFrame, min_length: int = MIN_LINE_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Runs of lines to drop: ``doc_id, dropped_runs array<struct<first, length>>``.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z.  A line of at least ``min_length`` characters in at least ``min_documents``
    documents stays in the document with the largest id alone.  The runs are a
    run-length-encoded bitmap over line numbers from 0; documents that lose nothing have no
    row.  Rows without an id lose nothing and are not counted; rows that repeat an id count
    as one document.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    line = F.btrim(F.col("line"), F.lit(ASCII_SPACE))
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
        .select("doc_id", "position", line.alias("line"))
        .where(F.length("line") >= min_length)
        .select("doc_id", "position", ascii_lower(F.col("line")).alias("key"))
        .select(
            "doc_id",
            "position",
            F.xxhash64("key").alias("hash"),
            F.xxhash64(F.lit("second"), "key").alias("hash2"),
            F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("deal"),
        )
        .repartition("hash", "hash2", "deal")
    )
    sums = (
        lines.groupBy("hash", "hash2", "deal", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash", "hash2", "deal")
        .agg(F.count("one").alias("documents"), F.max("doc_id").alias("last_doc"))
    )
    same_line = Window.partitionBy("hash", "hash2")
    decided = (
        sums.repartitionByRange("hash", "hash2")
        .select(
            "hash",
            "hash2",
            "deal",
            F.first("last_doc").over(same_line.orderBy(F.desc("last_doc"))).alias("keeper"),
            F.sum("documents").over(same_line).alias("documents"),
        )
        .where(F.col("documents") >= min_documents)
    )
    dropped = lines.join(decided, ["hash", "hash2", "deal"]).where(F.col("doc_id") != F.col("keeper"))
    positions = dropped.groupBy("doc_id").agg(F.sort_array(F.collect_set("position")).alias("positions"))
    return positions.select("doc_id", let(F.col("positions"), _runs).alias("dropped_runs"))


def _runs(positions):
    """Runs of consecutive numbers in a sorted array."""
    firsts = F.filter(positions, lambda p, i: (i == 0) | (F.get(positions, i - 1) != p - 1))
    lasts = F.filter(positions, lambda p, i: (i == F.size(positions) - 1) | (F.get(positions, i + 1) != p + 1))
    return F.zip_with(
        firsts, lasts, lambda a, b: F.struct(a.alias("first"), (b - a + 1).alias("length"))
    )


def _kept_lines(lines, runs):
    """The lines between the dropped runs, in linear time."""
    after = lambda run: run["first"] + run["length"]
    start = lambda i: F.when(i == 0, F.lit(0)).otherwise(after(F.get(runs, i - 1)))
    end = lambda i: F.when(i == F.size(runs), F.size(lines)).otherwise(F.get(runs, i)["first"])
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(runs)), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i))
    )
    return F.flatten(pieces)


def drop_shared_lines(
    docs: DataFrame, min_length: int = MIN_LINE_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    All columns and rows stay.  A NULL text stays NULL and counts as one empty line; a
    document that loses every line has an empty text.
    """
    runs = shared_line_runs(docs, min_length, min_documents).withColumnRenamed("doc_id", "_run_doc_id")
    joined = docs.join(runs, docs["doc_id"] == runs["_run_doc_id"], "left")
    # Taken from its table by reference, as ``docs`` may have a column of that name.
    dropped_runs = runs["dropped_runs"]
    lines = F.split("text", "\n", -1)
    kept = let(
        F.struct(lines.alias("lines"), dropped_runs.alias("runs")),
        lambda x: F.array_join(_kept_lines(x["lines"], x["runs"]), "\n"),
    )
    n_dropped = F.coalesce(
        F.aggregate(dropped_runs, F.lit(0).cast("long"), lambda total, run: total + run["length"]),
        F.lit(0).cast("long"),
    )
    n_lines = F.size(F.split(text_or_empty(), "\n", -1)).cast("long")
    text = F.when(dropped_runs.isNull(), docs["text"]).otherwise(kept)
    own = [docs[c] if c != "text" else text.alias("text") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*own, n_lines.alias("n_lines"), n_dropped.alias("n_dropped"))
