"""Removing long byte strings that occur more than once anywhere in the corpus.

A string is compared through the suffixes that start at its anchor (see
``suffix_anchors``).  Sampled splitters range-partition these suffixes by their leading
gram.  Neighbours with the same text around the anchor are repeats at once.  Where the texts
differ further out, as at the edge of a copied passage or at an edited word, the bytes
around the anchor are fetched, and all suffixes in them are sorted and compared in full.

Copies within a batch are recognised before the shuffle, and anchors with very many
different surroundings are compared by fingerprints of their strings, which spread evenly,
so no text that a large share of documents hold fills one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.storage import stored
from tidemark.llm.suffix_anchors import rolling_hashes, segments

WINDOW_BYTES = 200
#: Surroundings of one anchor that one task sorts; they take about 100 MB.
LARGE_ANCHOR = 20_000
#: Bytes by which suffixes are sorted at a time.
KEY_BYTES = 40
_SLICE_BYTES = 4_000_000
_SORT_BYTES = 300_000


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _anchored_segments(docs: DataFrame, window: int) -> DataFrame:
    """The segments of every text, one row each; ``known`` marks those already seen twice."""
    schema = StructType([docs.schema["doc_id"]]).add("anchor", "long").add("content", "long")
    schema = schema.add("start", "long").add("windows", "long").add("known", "boolean")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_utf8(text) for text in batch.column("text").to_pylist()]
            sizes = np.cumsum([len(text) for text in texts]) // _SLICE_BYTES
            for part in np.unique(sizes):
                first, end = np.searchsorted(sizes, [part, part + 1])
                found = segments(texts[first:end], window)
                if not len(found.text):
                    continue
                pairs = np.stack([found.anchor, found.content], axis=1).view("i8,i8").ravel()
                _, leader, place, count = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                known = count[place] > 1
                # One copy stands for all in the comparison; the others get keys of their own.
                other = np.arange(len(place)) != leader[place]
                rows = found.text + first
                spread = (found.content ^ (rows * 1_000_003 + found.start)) * -7046029254386353131
                anchor = np.where(other, spread, found.anchor)
                ids = batch.column("doc_id").take(pa.array(rows))
                columns = [anchor, found.content, found.start, found.windows, known]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=schema.names)

    return docs.mapInArrow(scan, schema)


def _compared(docs: DataFrame, window: int) -> DataFrame:
    """Segments that are ``repeated`` as a whole, or that must be ``compared`` with others."""
    anchor = Window.partitionBy("anchor")
    content = Window.partitionBy("anchor", "content")
    members = F.count("*").over(anchor)
    return (
        _anchored_segments(docs, window)
        .repartitionByRange("anchor")
        .withColumn("members", members)
        .where((F.col("members") > 1) | F.col("known"))
        .withColumn("surroundings_differ", F.min("content").over(anchor) != F.max("content").over(anchor))
        .withColumn("repeated", F.col("known") | (F.count("*").over(content) > 1))
        .withColumn("copy", F.row_number().over(content.orderBy("doc_id", "start")))
        .withColumn("compared", F.col("surroundings_differ") & (F.col("copy") == 1))
        .where(F.col("repeated") | F.col("compared"))
        .select("doc_id", "anchor", "start", "windows", "repeated", "compared", (F.col("members") > LARGE_ANCHOR).alias("large"))
    )


def _pieces(placed: DataFrame, window: int) -> DataFrame:
    """The bytes of each segment to compare: one row per segment from one row per document."""
    schema = StructType([placed.schema["doc_id"]]).add("anchor", "long").add("start", "long")
    schema = schema.add("large", "boolean").add("piece", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = [], []
            for i, (text, places) in enumerate(zip(batch.column("text").to_pylist(), batch.column("places").to_pylist())):
                data = _utf8(text)
                for p in places:
                    owner.append(i)
                    piece = data[p["start"] : p["start"] + p["windows"] + window - 1]
                    rows.append((p["anchor"], p["start"], p["large"], piece))
            columns = zip(*rows) if rows else ([],) * 4
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            ids = batch.column("doc_id").take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], names=schema.names)

    return placed.mapInArrow(cut, schema)


def _tied_suffixes(data: np.ndarray, suffixes: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes of ``data`` share their first ``window`` bytes with another.

    A multikey sort: by the first bytes, then further in only where these are equal.
    """
    width = min(KEY_BYTES, window)
    keys = np.lib.stride_tricks.sliding_window_view(data, width)
    tied = np.arange(len(suffixes))
    group = np.zeros(len(suffixes), np.int64)
    for depth in range(0, window, width):
        if not len(tied):
            break
        key = keys[suffixes[tied] + min(depth, window - width)].view(f"S{width}").ravel()
        order = np.argsort(key)
        order = order[np.argsort(group[order], kind="stable")]
        tied, key, group = tied[order], key[order], group[order]
        new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))
        shared = ~(new & np.append(new[1:], True))
        tied, group = tied[shared], np.cumsum(new)[shared]
    return tied


def _sorted_repeats(pieces: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all suffixes of ``pieces`` by their first ``window`` bytes; runs equal to another's."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(piece) for piece in pieces])
    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = (np.cumsum(sizes) - sizes)[owner] + offset
    repeated = np.zeros(len(suffixes), bool)
    repeated[_tied_suffixes(data, suffixes, window)] = True
    places = np.flatnonzero(repeated)
    first = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(owner[places], prepend=-1) != 0))
    return owner[places[first]], offset[places[first]], np.diff(np.append(first, len(places)))


def _compare_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Repeated windows among the pieces of each anchor, as runs ``doc_id, start, windows``."""
    schema = StructType([pieces.schema["doc_id"]]).add("start", "long").add("windows", "long")

    def compared(rows: pa.Table) -> pa.RecordBatch:
        owner, offset, count = _sorted_repeats(rows["piece"].to_pylist(), window)
        start = rows["start"].to_numpy()[owner] + offset
        ids = rows["doc_id"].combine_chunks().take(pa.array(owner))
        return pa.RecordBatch.from_arrays([ids, pa.array(start), pa.array(count)], names=schema.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            anchors = rows["anchor"].to_numpy()
            size = np.cumsum(pc.binary_length(rows["piece"]).to_numpy())
            # Cut only between anchors; the last anchor may go on in the next batch.
            edges = np.flatnonzero(np.diff(anchors)) + 1
            at = 0
            for edge in edges:
                if size[edge - 1] - (size[at - 1] if at else 0) >= _SORT_BYTES or edge == edges[-1]:
                    yield compared(rows.slice(at, edge - at))
                    at = int(edge)
            waiting = rows.slice(at)
        if waiting is not None and len(waiting):
            yield compared(waiting)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, schema)


def _compare_fingerprints(pieces: DataFrame, window: int) -> DataFrame:
    """The same for anchors with very many surroundings: each window is a row of its own."""
    schema = StructType([pieces.schema["doc_id"]]).add("anchor", "long").add("fingerprint", "long").add("start", "long")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("start").to_numpy()
            for i, piece in enumerate(batch.column("piece").to_pylist()):
                prints = rolling_hashes(np.frombuffer(piece, np.uint8), window).view(np.int64)
                same = pa.array(np.full(len(prints), i))
                columns = [batch.column("doc_id").take(same), batch.column("anchor").take(same)]
                columns += [pa.array(prints), pa.array(starts[i] + np.arange(len(prints)))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    rows = pieces.mapInArrow(expand, schema)
    key = ["anchor", "fingerprint"]
    repeated = rows.groupBy(*key).count().where("count > 1").drop("count")
    return rows.join(repeated, key).select("doc_id", "start", F.lit(1).cast("long").alias("windows"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross documents, and overlapping repeats within a
    document count.  Repeats are judged on the input, so all copies go.  Returns one row per
    row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes, which may end within a character.  A NULL text
    is empty.  Rows that repeat an id are copies like any others; a row without an id is not
    compared and keeps its text.
    """
    docs = docs.select("doc_id", "text")
    found = stored(_compared(docs.where(F.col("doc_id").isNotNull()), window), "repeats")
    # The same exchange of the texts serves both joins.
    texts = docs.repartition("doc_id")
    place = F.struct("anchor", "start", "windows", "large")
    places = found.where("compared").groupBy("doc_id").agg(F.collect_list(place).alias("places"))
    pieces = _pieces(texts.join(places, "doc_id"), window)
    covers = found.where("repeated").select("doc_id", "start", "windows")
    covers = covers.unionAll(_compare_pieces(pieces.where("not large"), window))
    if found.where("compared and large").limit(1).count():
        covers = covers.unionAll(_compare_fingerprints(pieces.where("large"), window))
    covers = covers.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("covers"))
    schema = StructType([docs.schema["doc_id"]]).add("n_bytes", "long").add("n_removed", "long")
    schema = schema.add("n_spans", "long").add("kept", "binary")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _without(_utf8(text), covers or [], window)
                for text, covers in zip(batch.column("text").to_pylist(), batch.column("covers").to_pylist())
            ]
            columns = zip(*rows) if rows else ([],) * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, kinds)], names=schema.names
            )

    return texts.join(covers, "doc_id", "left").select("doc_id", "text", "covers").mapInArrow(remove, schema)


def _without(data: bytes, covers: list[dict], window: int) -> tuple[int, int, int, bytes]:
    if not covers:
        return len(data), 0, 0, data
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, [c["start"] for c in covers], 1)
    np.add.at(edges, [c["start"] + c["windows"] + window - 1 for c in covers], -1)
    removed = np.cumsum(edges[:-1]) > 0
    spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
    return len(data), int(removed.sum()), spans, np.frombuffer(data, np.uint8)[~removed].tobytes()
