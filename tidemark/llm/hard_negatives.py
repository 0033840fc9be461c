"""Hard negatives for training embeddings: rows of another label that score almost like a positive.

Scores are inner products of integer vectors.  The best rows of a block are found by the
threshold algorithm: each dimension has a list of the block's rows sorted by value, and an
anchor walks every list from the end that adds most to its score.  A row met in any list is
scored in full.  The values reached so far bound the score of all rows not met yet, and the
walk ends once that bound is below the last place of every list of results wanted.

Blocks of rows and parts of the anchors meet in a grid of cells, so neither side is ever
held whole, and a task's memory does not grow with the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Larger components count as this much, so that sums over up to 8,192 dimensions stay exact.
LARGEST = 1 << 20
#: Vector components in a block of rows, and in a part of the anchors.
CELL_VALUES = 1 << 22
#: Beyond any possible score.
_ANY_SCORE = 1 << 54
_FIRST_DEPTH = 64


@dataclass(frozen=True)
class Range:
    """Scores from ``low`` to ``high``, of which the best are wanted."""

    low: int
    high: int


class SortedLists:
    """The rows of a block, and for each dimension their order by value."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors.astype(np.float64), ids
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, ranges: list[Range], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range the ``k`` best ``allowed`` rows in it and their scores; ties go to the smaller id."""
        size = len(self.ids)
        rising, falling = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        scores = np.zeros(size)
        met = np.zeros(size, bool)
        depth, step = 0, _FIRST_DEPTH
        while depth < size:
            end = min(size, depth + step)
            fresh = np.zeros(size, bool)
            fresh[self.order[rising, depth:end]] = True
            fresh[self.order[falling, size - end : size - depth]] = True
            fresh = np.flatnonzero(fresh & ~met)
            scores[fresh] = self.vectors[fresh] @ anchor
            met[fresh] = True
            depth, step = end, 2 * step
            bound = self.vectors[self.order[rising, end - 1], rising] @ anchor[rising]
            bound += self.vectors[self.order[falling, size - end], falling] @ anchor[falling]
            found = scores[met & allowed]
            if all(bound < _last_place(found, wanted, k) for wanted in ranges):
                break
        else:
            met[:] = True  # rows that an anchor of zeros never meets score 0
        rows = np.flatnonzero(met & allowed)
        results = []
        for wanted in ranges:
            inside = rows[(scores[rows] >= wanted.low) & (scores[rows] <= wanted.high)]
            if len(inside) > k:
                last = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                inside = inside[scores[inside] >= last]
            inside = inside[np.lexsort((self.ids[inside], -scores[inside]))][:k]
            results.append((inside, scores[inside].astype(np.int64)))
        return results


def _last_place(scores: np.ndarray, wanted: Range, k: int) -> float:
    """The score that a further row must reach to matter."""
    inside = scores[(scores >= wanted.low) & (scores <= wanted.high)]
    return wanted.low if len(inside) < k else np.partition(inside, len(inside) - k)[len(inside) - k]


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimensions)


def _best_rows(rows: DataFrame, anchors: DataFrame, dimensions: int, grid: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each anchor and each of its ``ranges``, over all blocks.

    ``ranges`` is a list of ``positive_id``, ``positive_score``, ``low`` and ``high``; returns
    ``anchor_row``, ``anchor_id``, ``positive_rank`` (place in ``ranges``), ``positive_id``,
    ``positive_score``, ``rank``, ``found_id`` and ``found_score``.
    """
    blocks, parts = grid
    names = ["anchor_row", "anchor_id", "positive_rank", "positive_id", "positive_score", "found_id", "found_score"]

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(part):
            lists = SortedLists(_matrix(block["vector"], dimensions), block["vec_id"].to_numpy())
            row, label = block["row"].to_numpy(), block["label"].to_numpy()
            vectors = _matrix(part["vector"], dimensions).astype(np.float64)
            columns = (part[name].to_pylist() for name in ("row", "vec_id", "label", "ranges"))
            for vector, own_row, own_id, own_label, wanted in zip(vectors, *columns):
                allowed = (label == own_label) & (row != own_row) if same_label else label != own_label
                found = lists.best(vector, allowed, [Range(w["low"], w["high"]) for w in wanted], k)
                for i, (w, (places, scores)) in enumerate(zip(wanted, found)):
                    mine = (own_row, own_id, i, w["positive_id"], w["positive_score"])
                    out += [(*mine, *pair) for pair in zip(lists.ids[places].tolist(), scores.tolist())]
        columns = zip(*out) if out else ([],) * len(names)
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=names)

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        return (
            df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(own_count)).cast("int"))
            .withColumn(other, every)
            .repartition(blocks * parts, "block", "part")
            .groupBy("block", "part")
        )

    # Both sides come from one table; columns of the same origin would be lost from the second.
    anchors = anchors.select(*[F.col(name).alias(name) for name in anchors.columns])
    cells = dealt(rows, "block", blocks, "part", parts).cogroup(dealt(anchors, "part", parts, "block", blocks))
    found = cells.applyInArrow(search, ", ".join(f"{name} long" for name in names))
    place = F.row_number().over(
        Window.partitionBy("anchor_row", "positive_rank").orderBy(F.desc("found_score"), "found_id")
    )
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80
) -> DataFrame:
    """The best rows of another label that score at most like a positive, and not far below it.

    ``vectors`` has ``vec_id`` (a whole number), ``label`` (likewise) and ``embedding``;
    ``is_anchor`` says which rows to find negatives for.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each of them come the ``negatives`` best
    rows of other labels that reach ``lowest_percent`` of the positive's score without
    exceeding it.  Higher scores come first, then smaller ids.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, label or vector, or with a component that is missing or not finite,
    take no part.  Shorter vectors count as filled up with zeros.  Rows that repeat an id are
    rows of their own.  An anchor without positives, or whose positives no negative comes
    near, gives no rows.
    """
    number = F.col("embedding")
    scaled = F.transform(
        number, lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")
    )
    finite = F.forall(number, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & number.isNotNull() & finite).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            scaled.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ),
        "scaled-vectors",
    )
    size, anchor_count, dimensions = kept.agg(
        F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    cell_rows = max(1, CELL_VALUES // max(1, dimensions))
    at_once = vectors.sparkSession.sparkContext.defaultParallelism
    grid = max(at_once, math.ceil(size / cell_rows)), max(1, math.ceil(anchor_count / cell_rows))
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(dimensions) - F.size("vector")))
    kept = kept.withColumn("vector", filled)
    rows, anchors = kept.drop("is_anchor"), kept.where("is_anchor").drop("is_anchor")
    nothing = F.lit(None).cast("long")

    def score_range(positive_id: Column, positive_score: Column, low: Column, high: Column) -> Column:
        return F.struct(
            positive_id.alias("positive_id"), positive_score.alias("positive_score"), low.alias("low"), high.alias("high")
        )

    any_score = F.array(score_range(nothing, nothing, F.lit(-_ANY_SCORE), F.lit(_ANY_SCORE)))
    best = _best_rows(rows, anchors.withColumn("ranges", any_score), dimensions, grid, positives, same_label=True)
    score = F.col("found_score")
    # The smallest whole score of at least lowest_percent of the positive's.
    low = -F.floor(-score * lowest_percent / 100)
    ranges = best.groupBy(F.col("anchor_row").alias("row")).agg(
        F.collect_list(score_range(F.col("found_id"), score, low, score)).alias("ranges")
    )
    near = _best_rows(rows, anchors.join(stored(ranges, "positives"), "row"), dimensions, grid, negatives, same_label=False)
    return near.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("found_score").alias("negative_score"),
    )
