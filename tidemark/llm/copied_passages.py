"""Removing long passages that an earlier document already holds.

Documents are parsed relative to the documents before them, as in a Lempel-Ziv compressor
whose dictionary is the corpus.  The dictionary's phrases are cut where the text itself says
so: of the short word runs in every window the one with the smallest hash is the window's
anchor, and a phrase is all windows in a row with one anchor.  Copies of a passage are thus
cut alike wherever they stand.  The dictionary is indexed by anchor, in as many blocks as
Spark has partitions.

Parsing is greedy.  A phrase that an earlier document holds as a whole becomes part of a
factor at once.  Around the ends of a factor, and where a copied passage is too short for a
whole phrase, an anchor is known while its phrase is new; only there are single windows
looked up.  Every window lies in exactly one phrase, so no copied window is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.storage import stored
from tidemark.llm.suffix_anchors import smallest_in_runs
from tidemark.llm.word_runs import RunHashes, word_hashes

WINDOW_WORDS = 50
#: Words in the runs from which anchors are chosen.
ANCHOR_WORDS = 10
_PLACE = np.uint64(0xFFFFFFFF)
_BATCH_BYTES = 4_000_000


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _batches(texts: list[bytes]) -> Iterator[slice]:
    """Slices of ``texts`` of a few megabytes each; a longer text has its own."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _BATCH_BYTES:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def _phrases(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """The phrases of ``texts``: text number, anchor, content, first word and number of windows."""
    gram = min(ANCHOR_WORDS, window)
    hashes, counts = word_hashes(texts)
    if len(hashes) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    runs = RunHashes(hashes)
    first = np.arange(len(hashes) - gram + 1)
    grams = runs.between(first, first + gram)
    ranked = (grams & ~_PLACE) | first.astype(np.uint64)
    anchors = (smallest_in_runs(ranked, window - gram + 1) & _PLACE).astype(np.int64)
    ends = np.cumsum(counts)
    begins = ends - counts
    change = np.append(True, anchors[1:] != anchors[:-1])
    change[begins[begins < len(change)]] = True
    starts = np.flatnonzero(change)
    owner = np.searchsorted(ends, starts, "right")
    last = ends[owner] - window + 1
    inside = starts < last
    stops = np.minimum(np.append(starts[1:], len(change)), last)
    starts, stops, owner = starts[inside], stops[inside], owner[inside]
    content = runs.between(starts, stops + window - 1)
    return owner, grams[anchors[starts]].view(np.int64), content.view(np.int64), starts - begins[owner], stops - starts


def _dictionary(docs: DataFrame, window: int) -> DataFrame:
    """One row per phrase and place: ``doc_id``, ``version``, ``anchor``, ``content``, ``start``, ``windows``."""
    schema = StructType([docs.schema["doc_id"], docs.schema["version"]])
    schema = schema.add("anchor", "long").add("content", "long").add("start", "integer").add("windows", "integer")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_utf8(text) for text in batch.column("text").to_pylist()]
            for part in _batches(texts):
                owner, *columns = _phrases(texts[part], window)
                rows = pa.array(owner + part.start)
                arrays = [batch.column(name).take(rows) for name in ("doc_id", "version")]
                arrays += [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.mapInArrow(scan, schema)


def _single_windows(texts: DataFrame, window: int) -> DataFrame:
    """Each window of the phrases in ``places``: ``doc_id``, ``version``, ``start`` and its hash as ``print``."""
    schema = StructType([texts.schema["doc_id"], texts.schema["version"]]).add("start", "integer").add("print", "long")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, places) in enumerate(zip(batch.column("text").to_pylist(), batch.column("places").to_pylist())):
                runs = RunHashes(word_hashes([_utf8(text)])[0])
                starts = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in places])
                prints = runs.between(starts, starts + window).view(np.int64)
                same = pa.array(np.full(len(starts), i))
                arrays = [batch.column(name).take(same) for name in ("doc_id", "version")]
                arrays += [pa.array(starts, pa.int32()), pa.array(prints)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return texts.mapInArrow(expand, schema)


def _without(text: str | None, factors: list[dict] | None, window: int) -> tuple[int, int, str]:
    words = _utf8(text).split()
    covered = np.zeros(len(words) + 1, np.int64)
    if factors:
        np.add.at(covered, [f["start"] for f in factors], 1)
        np.add.at(covered, [f["start"] + f["windows"] + window - 1 for f in factors], -1)
    stays = np.cumsum(covered[:-1]) == 0
    kept = words if stays.all() else [word for word, stay in zip(words, stays.tolist()) if stay]
    return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")


def drop_copied_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a run of ``window`` words that a document with a smaller id also holds.

    Words are what ASCII white space separates.  Runs are judged on the input, so what one
    document loses still counts against later ones.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single
    spaces.  A NULL text has no words.  Rows that repeat an id are not compared with each
    other, and a row without an id is compared with none; it keeps all its words.
    """
    # Rows that repeat an id differ in their text, or lose the same words.
    docs = docs.select("doc_id", "text", F.hash("text").alias("version"))
    phrases = stored(_dictionary(docs.where(F.col("doc_id").isNotNull()), window), "phrases")
    # Phrases whose anchor stands in a single place, most of them, need no further look.
    # They are stored, so that the join deals the places of a common anchor to several tasks.
    anchors = (
        phrases.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("n > 1 and low < high")
        .select("anchor")
    )
    anchors = stored(anchors, "repeated-anchors")
    known = stored(phrases.join(anchors, "anchor", "left_semi"), "known-anchors")
    holders = stored(known.groupBy("anchor", "content").agg(F.min("doc_id").alias("holder")), "phrase-holders")
    several = holders.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", F.lit(True).alias("contents_differ"))
    contents = stored(holders.join(several, "anchor", "left"), "phrase-contents")
    parsed = stored(
        known.join(contents, ["anchor", "content"])
        .select("doc_id", "version", "start", "windows", (F.col("holder") < F.col("doc_id")).alias("copied"), "contents_differ")
        .where("copied or contents_differ"),
        "parsed-phrases",
    )
    # The same exchange of the texts serves both joins.
    texts = docs.repartition("doc_id")
    place = F.struct("start", "windows")
    open_places = parsed.where("not copied").groupBy("doc_id", "version").agg(F.collect_list(place).alias("places"))
    windows = stored(_single_windows(texts.join(open_places, ["doc_id", "version"]), window), "single-windows")
    first = windows.groupBy("print").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
    copied_windows = (
        windows.join(first.where("holder < last"), "print")
        .where("holder < doc_id")
        .select("doc_id", "version", "start", F.lit(1).alias("windows"))
    )
    factors = parsed.where("copied").select("doc_id", "version", "start", "windows").unionAll(copied_windows)
    factors = factors.groupBy("doc_id", "version").agg(F.collect_list(place).alias("factors"))
    schema = StructType([docs.schema["doc_id"]]).add("n_words", "long").add("n_removed", "long").add("kept", "string")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("factors").to_pylist())
            columns = zip(*(_without(text, factors, window) for text, factors in pairs)) if len(batch) else ([],) * 3
            kinds = (pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)], names=schema.names)

    return texts.join(factors, ["doc_id", "version"], "left").select("doc_id", "text", "factors").mapInArrow(remove, schema)
