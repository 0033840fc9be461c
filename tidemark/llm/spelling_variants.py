"""Grouping words that differ in one character around their most frequent spelling.

The words form a tree from their first character on and another from their last one on; every
node of either tree has a number.  A word without its character at ``i`` is then a pair of
numbers: the node of what stands before ``i`` and the node of what follows it.  Two words with
an equal pair differ in one replaced character, and a word that has such a pair without any
character taken out differs by an inserted one.  An equi-join on pairs of integers thus finds
exactly the near words, whatever their length, and never compares two words that are not near.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tidemark.llm.storage import stored

LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_COUNT = 5
#: A spelling is the form of another one if it occurs this many times as often.
MIN_RATIO = 5
#: Words sampled to deal the words in alphabetical ranges, and words in a range.
SAMPLE_WORDS = 20_000
RANGE_WORDS = 200_000
_NODE_BITS = 40


def letter_runs(text: str) -> list[str]:
    """Runs of Latin letters, with A-Z alone lower-cased."""
    return LETTER_RUN.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; a NULL text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column("text").to_pylist():
                found.update(letter_runs(text or ""))
            words = [word for word in found if len(word) >= min_letters]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _alphabetical(words: DataFrame, ranges: int, fraction: float) -> tuple[DataFrame, dict[str, int]]:
    """``words`` dealt and sorted in ranges of ``spelling``, and numbers for nodes that ranges share.

    Two words of different ranges share only beginnings of the word that starts the later
    range, so those few beginnings are numbered once for all.
    """
    sample = sorted(r["spelling"] for r in words.select("spelling").sample(fraction, seed=0).collect())
    starts = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []
    shared = {start[:i]: 0 for start in starts for i in range(1, len(start) + 1)}
    shared = {beginning: i + 1 for i, beginning in enumerate(shared)}
    schema = StructType([*words.schema.fields]).add("range", "integer")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [bisect_right(starts, spelling) for spelling in batch.column("spelling").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int32())], names=schema.names)

    dealt = words.mapInArrow(deal, schema)
    return dealt.repartitionById(len(starts) + 1, "range").sortWithinPartitions("range", "spelling"), shared


def _with_nodes(words: DataFrame, name: str, ranges: int, fraction: float) -> DataFrame:
    """``words`` with the tree nodes along ``spelling`` as ``name``, the root first, and its place as ``place``."""
    ordered, shared = _alphabetical(words, ranges, fraction)
    schema = StructType([f for f in words.schema.fields if f.name != "spelling"]).add("place", "long").add(name, ArrayType(LongType()))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, path, current = "", [0], None
        for batch in batches:
            places, paths = [], []
            for spelling, part in zip(batch.column("spelling").to_pylist(), batch.column("range").to_pylist()):
                if part != current:
                    current = part
                    node = place = (part + 1) << _NODE_BITS
                same = 0
                while same < min(len(previous), len(spelling)) and previous[same] == spelling[same]:
                    same += 1
                del path[same + 1 :]
                for i in range(same, len(spelling)):
                    known = shared.get(spelling[: i + 1])
                    if known is None:
                        node += 1
                    path.append(known or node)
                previous = spelling
                place += 1
                places.append(place)
                paths.append(path.copy())
            columns = [batch.column(n) for n in schema.names[:-2]]
            columns += [pa.array(places, pa.int64()), pa.array(paths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ordered.mapInArrow(number, schema)


def _numbered(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``id`` in code-point order, and the nodes ``before`` and ``after`` each of its places."""
    size = words.count()
    at_once = words.sparkSession.sparkContext.defaultParallelism
    ranges, fraction = max(at_once, size // RANGE_WORDS), min(1.0, SAMPLE_WORDS / max(1, size))
    forward = _with_nodes(words.withColumn("spelling", F.col("word")), "before", ranges, fraction)
    forward = stored(forward.withColumnRenamed("place", "id"), "word-beginnings")
    backward = _with_nodes(forward.withColumn("spelling", F.reverse("word")), "after", ranges, fraction)
    return stored(backward.drop("place").withColumn("after", F.reverse("after")), "word-nodes")


def _near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and the most frequent near word as ``best`` (``n`` negative, ``id``).

    A pair of nodes belongs to one place in the words that share it, so each near word by
    replacement is counted at one place.  In a run of equal characters any of them can be
    taken out for the same result; only the first counts.
    """
    length = F.size("before") - 1
    taken_out = F.transform(
        F.sequence(F.lit(0), length - 1),
        lambda i: F.struct(
            F.get("before", i).alias("before"),
            F.get("after", i + 1).alias("after"),
            F.lit(True).alias("shorter"),
            ((i == 0) | (F.substring("word", i, F.lit(1)) != F.substring("word", i + 1, F.lit(1)))).alias("counts"),
        ),
    )
    whole = F.transform(
        F.sequence(F.lit(0), length),
        lambda i: F.struct(
            F.get("before", i).alias("before"), F.get("after", i).alias("after"), F.lit(False).alias("shorter"), F.lit(False).alias("counts")
        ),
    )
    pairs = words.select("id", "n", F.inline(F.concat(taken_out, whole)))
    group = Window.partitionBy("before", "after")
    by_count = group.orderBy(F.desc("n"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.struct((-F.col("n")).alias("n"), "id")
    near = F.when(
        F.col("shorter"), F.col("all_shorter") - 1 + F.when(F.col("counts"), F.col("members") - F.col("all_shorter")).otherwise(0)
    ).otherwise(F.col("all_counting"))
    return (
        pairs.withColumns(
            {
                "members": F.count("*").over(group),
                "all_shorter": F.count_if("shorter").over(group),
                "all_counting": F.count_if("counts").over(group),
                "first": F.first(rank).over(by_count),
                "second": F.nth_value(rank, 2).over(by_count),
            }
        )
        .where("members > 1")
        .withColumn("best", F.when(F.col("first.id") == F.col("id"), F.col("second")).otherwise(F.col("first")))
        .groupBy("id")
        .agg(F.sum(near).alias("n_near"), F.min("best").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root_id``, where following ``form_id`` from ``id`` ends.

    Each round doubles the steps taken.  Counts grow by the ratio with every step, so a
    handful of rounds suffice for any corpus.
    """
    links = stored(forms.select("id", F.col("form_id").alias("root_id")), "word-roots")
    while True:
        onward = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        joined = stored(links.join(onward, "root_id", "left"), "word-roots")
        links = joined.select("id", F.coalesce("further", "root_id").alias("root_id"))
        if joined.where("further is not null").isEmpty():
            return links


def group_variants(words: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Each word's near words and the spelling it probably stands for.

    ``words`` holds distinct words as ``word`` with their counts ``n``; a NULL or empty word is
    left out.  Two words are near if one character is inserted, deleted or replaced.  ``form``
    is the near word with the largest count (ties: smallest in code-point order) if that is at
    least ``min_ratio`` times the word's own, else NULL.  Returns ``word``, ``form``, ``root``
    (the last form that is reached by going from form to form, or the word itself), ``n``,
    ``n_near`` and ``form_n``.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in circles")
    numbered = _numbered(words.where("word <> ''").select("word", "n"))
    found = stored(numbered.select("id", "word", "n").join(_near_words(numbered), "id", "left"), "near-words")
    has_form = -F.col("best.n") >= F.col("n") * min_ratio
    found = found.withColumn("form_id", F.when(has_form, F.col("best.id"))).withColumn("form_n", F.when(has_form, -F.col("best.n")))
    spelled = found.select("id", "word")
    roots = _roots(found.where("form_id is not null"))
    return (
        found.join(spelled.select(F.col("id").alias("form_id"), F.col("word").alias("form")), "form_id", "left")
        .join(roots, "id", "left")
        .join(spelled.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The spellings in the texts of ``docs``, grouped by ``group_variants``."""
    return group_variants(stored(count_words(docs), "word-counts"))
