"""Packing documents into training sequences together with documents like them.

Full windows of a long document become sequences of their own.  What remains of each
document goes to a shard of similar remainders, where a BM25 index over token ids finds the
unused neighbours of a seed document; they fill its window greedily, and the last one is
cut where the window is full.

How much a token counts depends on how rare it is in all documents.  Shards come from
halving the documents again and again, each time across the direction in which their
weighted tokens differ most, so that neighbours tend to stay together.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.llm.storage import stored
from tidemark.llm.tokens import load_vocabulary, token_ids
from tidemark.llm.workers import with_text_columns

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
SHARD_DOCUMENTS = 8192
#: Dimensions of the vectors by which documents are dealt to shards.
VECTOR_SIZE = 64
#: Documents that say where to halve: so many per shard, and at least so many in all.
SAMPLE_PER_SHARD = 32
MIN_SAMPLE = 4000
#: Seeds whose neighbours are looked up together.
SEEDS_AT_ONCE = 32
#: Neighbours ranked at first.
NEAREST = 128
_K1, _B = 1.2, 0.75
TOKENIZED = {
    "doc_tokens": pa.int64(),
    "window_crcs": pa.list_(pa.int64()),
    "rest": pa.binary(),
}


class Rarity:
    """How much each token counts, and the mean length of a remainder, over all documents."""

    def __init__(self, frequency: np.ndarray, documents: int, mean_length: float):
        self.idf = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
        self.mean_length = max(mean_length, 1.0)


class Vectors:
    """Random projections of BM25 weights, of length 1; documents with rare tokens in common are near."""

    def __init__(self, rarity: Rarity):
        random = np.random.default_rng(0)
        self.tokens = random.standard_normal((len(rarity.idf), VECTOR_SIZE), np.float32)
        self.tokens *= rarity.idf[:, None].astype(np.float32)

    def of(self, texts: list[np.ndarray], random: np.random.Generator) -> np.ndarray:
        """A row per text, with a little noise that parts equal texts where a shard cannot hold them all."""
        out = np.zeros((len(texts), VECTOR_SIZE), np.float32)
        for i, text in enumerate(texts):
            tokens, counts = np.unique(text, return_counts=True)
            out[i] = (counts / (counts + _K1)).astype(np.float32) @ self.tokens[tokens]
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
        return out + 1e-3 * random.standard_normal(out.shape, np.float32)


def split_shards(sample: np.ndarray, shards: int) -> tuple | None:
    """A tree of ``(direction, threshold, shards below it, lower tree, upper tree)`` with ``shards`` leaves."""
    if shards == 1:
        return None
    lower = shards // 2
    direction = np.zeros(VECTOR_SIZE, np.float32)
    direction[0] = 1
    if len(sample) > 1:
        direction = np.linalg.eigh(np.cov(sample.T))[1][:, -1].astype(np.float32)
    along = sample @ direction
    threshold = float(np.quantile(along, lower / shards)) if len(sample) else 0.0
    below = along <= threshold
    return direction, threshold, lower, split_shards(sample[below], lower), split_shards(sample[~below], shards - lower)


def shard_numbers(tree: tuple | None, vectors: np.ndarray) -> np.ndarray:
    """The shard of each row of ``vectors``."""
    out = np.zeros(len(vectors), np.int32)
    if tree is not None and len(vectors):
        direction, threshold, lower, low, high = tree
        below = vectors @ direction <= threshold
        out[below] = shard_numbers(low, vectors[below])
        out[~below] = lower + shard_numbers(high, vectors[~below])
    return out


class NeighbourIndex:
    """A BM25 index over the remainders of one shard."""

    def __init__(self, texts: list[np.ndarray], rarity: Rarity):
        seen = [np.unique(text, return_counts=True) for text in texts]
        sizes = np.array([len(text) for text in texts], float)
        kinds = [len(tokens) for tokens, _ in seen]
        values, token, frequency = np.unique(
            np.concatenate([t for t, _ in seen]), return_inverse=True, return_counts=True
        )
        counts = np.concatenate([n for _, n in seen]).astype(float)
        owner = np.repeat(np.arange(len(texts)), kinds)
        length = _K1 * (1 - _B + _B * sizes / rarity.mean_length)
        weight = counts * (_K1 + 1) / (counts + length[owner]) * rarity.idf[values][token]
        self.own = np.split(token, np.cumsum(kinds)[:-1])
        order = np.argsort(token, kind="stable")
        self.last = np.cumsum(frequency)
        self.first = self.last - frequency
        self.owner, self.weight = owner[order], weight[order]
        self.size = len(texts)
        # Tokens of many texts have a full row of weights each, which add up faster than lists.
        self.common = frequency * 32 > self.size
        self.row = np.cumsum(self.common) - 1
        self.rows = np.zeros((int(self.common.sum()), self.size), np.float32)
        inside = self.common[token]
        self.rows[self.row[token[inside]], owner[inside]] = weight[inside]

    def scores(self, seeds: np.ndarray) -> np.ndarray:
        """BM25 scores of all remainders for the tokens of each seed, one row per seed."""
        own = [self.own[seed] for seed in seeds]
        wanted = np.zeros((len(seeds), len(self.rows)), np.float32)
        for i, tokens in enumerate(own):
            wanted[i, self.row[tokens[self.common[tokens]]]] = 1
        total = wanted @ self.rows
        for i, tokens in enumerate(own):
            rare = tokens[~self.common[tokens]]
            if len(rare):
                sizes = self.last[rare] - self.first[rare]
                places = np.arange(sizes.sum()) + np.repeat(self.first[rare] - np.cumsum(sizes) + sizes, sizes)
                total[i] += np.bincount(self.owner[places], self.weight[places], minlength=self.size)
        return total


def _fill(texts: list[np.ndarray], size: int, rarity: Rarity) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(text, start, length)``, each with ``size`` tokens but for the last."""
    if not texts:
        return
    index = NeighbourIndex(texts, rarity)
    used = np.zeros(len(texts), int)
    left = np.array([len(text) for text in texts])
    scores = {}
    for seed in range(len(texts)):
        while left[seed]:
            sequence, room = [], size

            def put(i: int) -> int:
                n = min(left[i], room)
                sequence.append((int(i), int(used[i]), int(n)))
                used[i] += n
                left[i] -= n
                return room - n

            if seed not in scores:
                # The next seeds are scored together, which costs little more than one.
                seeds = seed + np.flatnonzero(left[seed:])[:SEEDS_AT_ONCE]
                scores = dict(zip(seeds.tolist(), index.scores(seeds)))
            room = put(seed)
            if room:
                unused = np.flatnonzero(left)
                far = -scores[seed][unused]
                # The nearest few nearly always suffice; only then are all the others ranked.
                for count in (NEAREST, len(unused)):
                    if not room:
                        break
                    part = np.argpartition(far, count)[:count] if count < len(unused) else np.arange(len(unused))
                    ranking = unused[part[np.argsort(far[part], kind="stable")]]
                    ranking = ranking[left[ranking] > 0]
                    while room and len(ranking):
                        fitting = ranking[left[ranking] <= room]
                        room = put(fitting[0] if len(fitting) else ranking[0])
                        ranking = ranking[left[ranking] > 0]
            yield sequence


def _powers_of_two(sequence: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a sequence into ones whose lengths are powers of two, so that none needs padding."""
    total = sum(n for _, _, n in sequence)
    pieces = sequence[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        part = []
        while room:
            text, start, n = pieces.pop()
            if n > room:
                pieces.append((text, start + room, n - room))
                n = room
            part.append((text, start, n))
            room -= n
        yield part


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Deal all tokens of ``docs`` into sequences of at most ``sequence_tokens``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.  A document is its tokens
    and an end token; a NULL or empty text is the end token alone.  Returns one row per
    piece: ``doc_id``, ``start`` and ``length`` in the document, ``ids_crc32`` over the ids
    as little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Sequences are full, or as long as a power of two.  Rows that repeat an id are
    packed as documents of their own.
    """
    if sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def tokenize(texts: list[str | None]) -> dict[str, list]:
        vocabulary = load_vocabulary(path)
        out = {name: [] for name in TOKENIZED}
        for text in texts:
            ids = np.append(token_ids(vocabulary, text), np.uint32(END_TOKEN)).astype("<u4")
            cut = len(ids) // sequence_tokens * sequence_tokens
            out["doc_tokens"].append(len(ids))
            out["window_crcs"].append([crc32(ids[i : i + sequence_tokens]) for i in range(0, cut, sequence_tokens)])
            rest = ids[cut:]
            out["rest"].append((rest.astype("<u2") if vocabulary.max_token_value < 1 << 16 else rest).tobytes())
        return out

    tokenized = stored(with_text_columns(docs, tokenize, TOKENIZED, keep=["doc_id"]), "tokenized")
    vocabulary_size = load_vocabulary(path).max_token_value + 1
    width = "<u2" if vocabulary_size <= 1 << 16 else "<u4"
    rarity = _rarity(tokenized, vocabulary_size, width)
    shards = max(1, math.ceil(tokenized.count() / SHARD_DOCUMENTS))
    sharded = _with_shards(tokenized, shards, rarity, width)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    schema = StructType([tokenized.schema["doc_id"]])
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        shard = pa.Table.from_batches(batches)
        sizes = shard["doc_tokens"].to_numpy()
        rests = [np.frombuffer(x, width) for x in shard["rest"].to_pylist()]
        sequence = TaskContext.get().partitionId() << 32
        rows = []
        for i, crcs in enumerate(shard["window_crcs"].to_pylist()):
            for k, crc in enumerate(crcs):
                rows.append((i, k * sequence_tokens, sequence_tokens, crc, sizes[i], sequence, 0))
                sequence += 1
        packed = [i for i, rest in enumerate(rests) if len(rest)]
        for filled in _fill([rests[i] for i in packed], sequence_tokens, shared.value):
            for part in _powers_of_two(filled):
                offset = 0
                for text, start, n in part:
                    i = packed[text]
                    crc = crc32(rests[i][start : start + n].astype("<u4"))
                    rows.append((i, sizes[i] - len(rests[i]) + start, n, crc, sizes[i], sequence, offset))
                    offset += n
                sequence += 1
        columns = np.array(rows, np.int64).T
        owner = shard["doc_id"].combine_chunks().take(pa.array(columns[0]))
        yield pa.RecordBatch.from_arrays([owner, *map(pa.array, columns[1:])], names=schema.names)

    return (
        sharded.repartitionById(shards, "shard")
        .sortWithinPartitions("doc_id", "doc_tokens")
        .mapInArrow(pack, schema)
    )


def _rarity(tokenized: DataFrame, vocabulary_size: int, width: str) -> Rarity:
    """Document frequencies over all remainders."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for rest in batch.column("rest").to_pylist():
                frequency[np.unique(np.frombuffer(rest, width))] += 1
        tokens = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(frequency[tokens])], names=["token", "n"])

    counts = tokenized.select("rest").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    frequency = np.zeros(vocabulary_size)
    frequency[found["token"]] = found["n"]
    documents, size = tokenized.agg(F.count("*"), F.avg(F.length("rest"))).first()
    return Rarity(frequency, documents, (size or 0) / np.dtype(width).itemsize)


def _with_shards(tokenized: DataFrame, shards: int, rarity: Rarity, width: str) -> DataFrame:
    """``tokenized`` with the number of each document's ``shard``."""
    if shards == 1:
        return tokenized.withColumn("shard", F.lit(0))
    context = tokenized.sparkSession.sparkContext
    shared = context.broadcast(rarity)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        projection = Vectors(shared.value)
        random = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            yield batch, projection.of([np.frombuffer(x, width) for x in batch.column("rest").to_pylist()], random)

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in vectors(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary())], names=["vector"])

    share = min(1.0, max(MIN_SAMPLE, shards * SAMPLE_PER_SHARD) / tokenized.count())
    sample = tokenized.select("rest").sample(share, seed=0).mapInArrow(show, "vector binary").collect()
    flat = np.frombuffer(b"".join(bytes(r["vector"]) for r in sample), np.float32)
    tree = context.broadcast(split_shards(flat.reshape(-1, VECTOR_SIZE), shards))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in vectors(batches):
            numbers = pa.array(shard_numbers(tree.value, found), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers], names=[*batch.schema.names, "shard"])

    return tokenized.mapInArrow(deal, StructType([*tokenized.schema, StructField("shard", IntegerType())]))
