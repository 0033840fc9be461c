"""Finding and removing benchmark passages in training documents.

A benchmark item's windows of consecutive words are hashed into a set that every worker
holds, and documents are scanned against it in one pass without a shuffle.  Hash hits are
verified word by word.  A benchmark too large for one set is taken in blocks of bounded
size, with one pass over the documents for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import letter_words
from tidemark.llm.workers import with_text_columns

WINDOW_WORDS = 10
#: Characters of benchmark text in one block; its index takes about 30 bytes per character.
BLOCK_CHARS = 4_000_000

#: Columns that a scan adds for each document.
FOUND = {
    "n_words": pa.int64(),
    "span_starts": pa.list_(pa.int64()),
    "span_ends": pa.list_(pa.int64()),
    "items": pa.list_(pa.string()),
}

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` word numbers."""
    n = len(ids) - length + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(length):
        hashes = hashes * _FACTOR + ids[i : i + n]
    return hashes ^ (hashes >> np.uint64(29))


class PassageIndex:
    """The windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for number, (_, text) in enumerate(items):
            words = letter_words(text)
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            if ids:
                found.setdefault(min(window, len(ids)), []).append((np.array(ids, np.uint64), number))
        self.windows = {}
        for length, texts in found.items():
            hashes = np.concatenate([_window_hashes(ids, length) for ids, _ in texts])
            rows = np.concatenate([np.lib.stride_tricks.sliding_window_view(ids, length) for ids, _ in texts])
            owner = np.concatenate([np.full(len(ids) - length + 1, number) for ids, number in texts])
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], rows[order].astype(np.uint32), owner[order]

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in a benchmark window, and the items whose windows occur."""
        number = self.vocabulary.get
        ids = np.fromiter((number(w, 0) for w in words), np.uint64, len(words))
        hit, items = np.zeros(len(words), bool), set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for length, (hashes, rows, owner) in self.windows.items():
            starts = np.flatnonzero(unknown[length:] == unknown[:-length]) if len(ids) >= length else []
            if not len(starts):
                continue
            own = _window_hashes(ids, length)[starts]
            first = np.searchsorted(hashes, own, "left")
            last = np.searchsorted(hashes, own, "right")
            for start, a, b in zip(starts[first < last], first[first < last], last[first < last]):
                same = (rows[a:b] == ids[start : start + length]).all(axis=1)
                if same.any():
                    hit[start : start + length] = True
                    items.update(owner[a:b][same].tolist())
        return hit, items


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[PassageIndex]:
    """Indexes over the benchmark, each built from about ``block_chars`` characters."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= block_chars:
            yield PassageIndex(block)
            block, size = [], 0
    yield PassageIndex(block)


def _runs(hit: np.ndarray) -> tuple[list[int], list[int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return edges[::2].tolist(), edges[1::2].tolist()


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Benchmark passages in each document.

    Words are runs of digits, letters and non-ASCII characters, without regard to the case
    of A-Z.  An item matches where ten of its consecutive words occur, or all its words if
    it has fewer.  Returns one row per document: ``doc_id``, ``n_words``, the hit words as
    runs ``[span_starts, span_ends)`` and the distinct ``items`` found.  A NULL or empty
    text has no words; an item without an id marks words but is not listed.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(index) for index in _blocks(benchmark, block_chars)]
    keep = ["doc_id"]
    if len(blocks) > 1:
        # Ids may repeat or be missing; stored numbers tell the rows apart in every pass.
        docs = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered-documents")
        keep = ["row", "doc_id"]
    found = []
    for shared in blocks:

        def scan(texts: list[str | None], shared=shared) -> dict[str, list]:
            out = {name: [] for name in FOUND}
            for text in texts:
                words = letter_words(text)
                hit, items = shared.value.scan(words)
                starts, ends = _runs(hit)
                names = sorted({shared.value.items[i] for i in items} - {None})
                for name, value in zip(FOUND, (len(words), starts, ends, names)):
                    out[name].append(value)
            return out

        found.append(with_text_columns(docs, scan, FOUND, keep=keep))
    if len(found) == 1:
        return found[0]
    return _merged(found)


def _merged(found: list[DataFrame]) -> DataFrame:
    """One row per numbered document from the rows of all blocks."""
    rows = found[0]
    for block in found[1:]:
        rows = rows.unionAll(block)
    lists = rows.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("span_starts")).alias("span_starts"),
        F.flatten(F.collect_list("span_ends")).alias("span_ends"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            merged = []
            for n, starts, ends in zip(batch["n_words"], batch["span_starts"], batch["span_ends"]):
                hit = np.zeros(n, bool)
                for a, b in zip(starts, ends):
                    hit[a:b] = True
                merged.append(_runs(hit))
            yield batch.assign(span_starts=[a for a, _ in merged], span_ends=[b for _, b in merged])

    return lists.drop("row").mapInPandas(merge, found[0].drop("row").schema)


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, unit: str = "documents", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` without benchmark passages; no column changes but ``text``.

    ``unit="documents"`` removes each document that holds a passage, ``unit="spans"`` cuts
    the passages out and keeps the rest of the text.
    """
    if unit not in ("documents", "spans"):
        raise ValueError(f"unit must be 'documents' or 'spans', not {unit!r}")
    context = docs.sparkSession.sparkContext
    for index in _blocks(benchmark, block_chars):
        shared = context.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = batch.schema.get_field_index("text")
                texts = batch.column(place).to_pylist()
                hits = [shared.value.scan(letter_words(text))[0] for text in texts]
                if unit == "documents":
                    yield batch.filter(pa.array([not hit.any() for hit in hits], pa.bool_()))
                else:
                    texts = [_cut(text, hit) if hit.any() else text for text, hit in zip(texts, hits)]
                    yield batch.set_column(place, "text", pa.array(texts, pa.string()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _cut(text: str, hit: np.ndarray) -> str:
    """``text`` without the runs of hit words."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for first, end in zip(*_runs(hit)):
        kept.append(raw[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")
