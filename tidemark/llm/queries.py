"""One job per operator over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import text_or_empty
from tidemark.llm.copied_passages import drop_copied_passages
from tidemark.llm.decontaminate import find_contamination
from tidemark.llm.language_id import identify_languages, train_language_model
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.line_dedup import drop_shared_lines
from tidemark.llm.lm_score import score_documents
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import quality_verdicts
from tidemark.llm.storage import read_table
from tidemark.llm.suffix_dedup import remove_repeats


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that at least five documents share, kept in the latest document only."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty(), 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs, learn=~held_out)
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_shares"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate(
        F.zip_with("span_starts", "span_ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n
    )
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    found = quality_verdicts(read_table(spark, data_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept", "distance")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return found.withColumns(joined)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the whole corpus predicts each document."""
    return score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once in the corpus."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier document already holds."""
    found = drop_copied_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
