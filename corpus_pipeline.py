"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept.  ``run`` writes every stage's result to the
shared folder of ``spark.checkpoint.dir`` and reads it back, so a lost executor never sets
the pipeline back by more than a stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import remove_contamination
from tidemark.llm.language_id import identify_languages, train_language_model
from tidemark.llm.line_dedup import drop_shared_lines
from tidemark.llm.near_dedup import drop_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.storage import read_table, stored

#: Share of a text's words that known languages must explain.
MIN_KNOWN_SHARE = 0.5


def _with_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` applied to ids and texts alone, so columns that it adds never replace those of ``docs``."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    # A struct needs a field, even for documents without other columns.
    packed = F.struct(F.lit(0).alias("_"), *others).alias("others")
    found = stage(docs.select("doc_id", "text", packed))
    return found.select(*[c if c not in others else F.col("others").getField(c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose words mostly fit no language of the corpus.

    Any mixture of known languages stays.  Without labels no language is known, and all
    documents with letters stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _with_own_columns(docs, lambda rows: identify_languages(rows, model).where(F.col("known_share") >= MIN_KNOWN_SHARE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that at least five documents share from all but one of them."""
    kept = _with_own_columns(docs, drop_shared_lines)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return remove_contamination(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
