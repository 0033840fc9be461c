"""Near-duplicate documents by min-max hashing.

Every permutation of the word shingles gives two signature values, the smallest and the
largest hash, so half as many hashes do.  Documents that agree in a band of the signature
are candidates, and each link is confirmed on the full shingle sets.

Copies with equal sets are represented by one of them from the start.  In a bucket of
candidates each document is compared with the bucket's first one only.  Other pairs of the
bucket are compared if they are not connected yet and share one of their rarest shingles, as
near sets must.  Large groups of copies thus take no comparison of all their pairs, and no
link between different groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored
from tidemark.llm.workers import with_text_columns

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: A pair at the similarity limit shares no band with probability (1 - 0.8^6)^40, about 5 in a million.
BANDS, BAND_VALUES = 40, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SIGNED = {"n_shingles": pa.int64(), "set_hash": pa.binary(), "bands": pa.list_(pa.int64())}


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``.

    Words are separated by ASCII white space, without regard to the case of A-Z.  A text of
    fewer words is one shingle, a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    if len(found) < words:
        return np.array([digest(b" ".join(found), seed=1)], np.uint64)
    hashes = np.fromiter(map(digest, found), np.uint64, len(found))
    n = len(hashes) - words + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(words):
        mixed = (mixed ^ hashes[k : k + n]) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """Band keys of each non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    signature = np.empty((2 * PERMUTATIONS, len(sets)), np.uint64)
    for p in range(PERMUTATIONS):
        hashed = values * _FACTORS[p]
        hashed += _SHIFTS[p]
        signature[2 * p] = np.minimum.reduceat(hashed, starts)
        signature[2 * p + 1] = np.maximum.reduceat(hashed, starts)
    # A band takes its values from different permutations, whose errors are independent.
    signature = signature.reshape(BAND_VALUES, BANDS, len(sets))
    keys = np.arange(BANDS, dtype=np.uint64)[:, None] * _MIX
    for row in signature:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(29)
    return np.ascontiguousarray(keys.T).view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def sign(texts: list[str | None]) -> dict[str, list]:
        out = {name: [] for name in _SIGNED}
        for first in range(0, len(texts), 256):
            sets = [shingles(text, words) for text in texts[first : first + 256]]
            filled = [s for s in sets if len(s)]
            bands = iter(_bands(filled)) if filled else iter(())
            for s in sets:
                out["n_shingles"].append(len(s))
                out["set_hash"].append(xxhash.xxh3_128_digest(s) if len(s) else None)
                out["bands"].append(next(bands) if len(s) else None)
        return out

    return with_text_columns(docs, sign, _SIGNED, keep=["doc_id"])


def _similarities(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``pairs`` (columns ``a``, ``b``) with the sizes of intersection and union of their shingle sets."""
    texts = docs.select("doc_id", "text").repartition("doc_id")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    schema = StructType([pairs.schema["a"], pairs.schema["b"]]).add("shared", "long").add("all", "long")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            shared, union = [], []
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if last_set is None or b != last:
                    last, last_set = b, shingles(b, words)
                own = shingles(a, words)
                common = len(own) + len(last_set) - len(np.union1d(own, last_set))
                shared.append(common)
                union.append(len(own) + len(last_set) - common)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(union, pa.int64())],
                names=schema.names,
            )

    return joined.mapInArrow(compare, schema)


def _possible_pairs(open_docs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of ``open_docs`` (``doc_id, component``) in different components that can be near.

    With each set sorted from rare to common shingles, near sets of given sizes share one of
    their first few.  Copies of one text differ in rare shingles, so that those few tell them
    apart and pairs come up only where a rare change is shared.
    """

    def list_shingles(texts: list[str | None]) -> dict[str, list]:
        sets = [shingles(text, words).view(np.int64) for text in texts]
        return {"size": list(map(len, sets)), "shingles": sets}

    texts = docs.join(open_docs, "doc_id")
    added = {"size": pa.int64(), "shingles": pa.list_(pa.int64())}
    listed = with_text_columns(texts, list_shingles, added, keep=["doc_id", "component"])
    found = stored(
        listed.dropDuplicates(["doc_id"]).select("doc_id", "component", "size", F.explode("shingles").alias("shingle")),
        "open-shingles",
    )
    common = found.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    rarest = Window.partitionBy("doc_id").orderBy(F.coalesce("documents", F.lit(1)), "shingle")
    first = (
        found.join(common, "shingle", "left")
        .withColumn("left", F.col("size") + 1 - F.row_number().over(rarest))
        .where((F.col("documents") > 1) & (F.col("left") * 100 >= F.col("size") * percent))
        .drop("documents")
    )
    # Most documents with a common shingle belong to one component; they need not meet each other.
    first = stored(first, "rare-shingles")
    counts = first.groupBy("shingle", "component").agg(F.count("*").alias("documents"))
    mains = counts.groupBy("shingle").agg(F.max_by("component", "documents").alias("main"), F.count("*").alias("parts"))
    first = first.join(mains.where("parts > 1").drop("parts"), "shingle")

    # The shingles left from this one on bound the size of a near set; sizes meet by steps of a tenth.
    step = lambda size: F.floor(F.log(size) / math.log(1.1))
    smallest = F.greatest(F.floor(F.col("size") * percent / 100), F.lit(1))
    largest = F.greatest(F.ceil(F.col("left") * (100 + percent) / percent) - F.col("size"), smallest)
    sized = first.select(
        "*", step(F.col("size")).alias("step"), F.explode(F.sequence(step(smallest), step(largest))).alias("other_step")
    )
    a, b = sized.where("component <> main").alias("a"), sized.alias("b")
    met = (
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.step") == F.col("b.other_step"))
        & (F.col("a.other_step") == F.col("b.step"))
        & (F.col("a.component") != F.col("b.component"))
        & ((F.col("b.component") == F.col("b.main")) | (F.col("a.doc_id") < F.col("b.doc_id")))
        & (F.least("a.left", "b.left") * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent)
    )
    return a.join(b, met).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def _links(docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """Components over documents with different shingle sets: ``node, component``."""
    first = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"))
    members = signed.join(first, ["set_hash", "doc_id"], "left_semi").select("doc_id", F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    rows = stored(members.join(leaders.where("leader <> last").drop("last"), "bucket"), "candidates")

    pairs = rows.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    near = F.col("shared") * 100 >= F.col("all") * percent
    components = connected_components(_similarities(pairs, docs, words).where(near).select("a", "b"))

    # Two documents of a bucket that were not compared matter only if they are not connected yet.
    placed = (
        rows.where("doc_id <> leader")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    split = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    open_docs = placed.join(split.where("least <> most"), "bucket").select("doc_id", "component").distinct()
    rest = stored(_possible_pairs(stored(open_docs, "open-documents"), docs, words, percent), "open-pairs")
    if not rest.limit(1).count():
        return components
    more = _similarities(rest, docs, words).where(near).select("a", "b")
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if at least ``similarity_percent`` of their joint shingles are
    common.  ``component_id`` is the smallest id that links lead to, and ``kept`` holds for
    the document with that id.  A text without words, NULL included, is linked with nothing
    and kept.  Rows that repeat an id are one document and get equal results; rows without
    an id are kept, each with a NULL component.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where(F.col("doc_id").isNotNull())
    signed = stored(_signatures(docs, shingle_words), "signatures")
    named = signed.where(F.col("doc_id").isNotNull())
    components = _links(known, named, shingle_words, similarity_percent)
    first = named.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("node"))
    groups = first.join(components, "node", "left").select(
        "set_hash", F.coalesce("component", "node").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(groups, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged."""
    found = near_duplicates(docs, shingle_words, similarity_percent)
    dropped = found.where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
