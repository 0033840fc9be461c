"""Scoring texts by a small network that predicts each word from both of its neighbours.

The prediction takes two steps, so that no word has to be weighed against the whole
vocabulary.  Words are dealt into classes: the most frequent have one each, the others share
one with words of the same ending.  A network predicts the class of a word from the classes
on both sides.  Its hidden layer then predicts which word of the class it is, by an output
vector for each word.  Words beyond the vocabulary share vectors within small hashed groups.

Both steps are fitted to the whole corpus through what maximum likelihood needs to know of
it: how often each class stands between each pair of classes, and the mean hidden layer around
each word.  A text's score is its masked pseudo-log-likelihood: the sum, over all words, of the
log-probability of the word given what stands on both sides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tidemark.llm.storage import stored
from tidemark.llm.words import letter_words

CLASSES = 96
ENDING_CLASSES = 40
#: Words with an output vector of their own; each Python worker holds them in memory.
VOCABULARY = 100_000
#: Groups per ending that share out all other words.
GROUPS = 1024
EMBEDDING, HIDDEN = 16, 64
STEPS, LEARNING_RATE = 200, 0.02
#: Directions of the hidden layer that tell the words of a class apart, and passes to fit them.
DIRECTIONS, WORD_STEPS = 16, 1
#: Occurrences of its class that a word's vector starts from, so that rare words stay near it.
PRIOR = 20.0
_EDGE = 0
_FIRST_ENDING = CLASSES - ENDING_CLASSES
_WORDS_AT_ONCE = 1_000_000
_CONTEXTS_AT_ONCE = 512


class Vocabulary(dict):
    """Numbers of words: the known ones from 1, then one for each hashed group of other words."""

    def __init__(self, known: dict[bytes, int], groups: int):
        super().__init__(known)
        self.first_group = len(known) + 1
        self.groups = groups

    def __reduce__(self):
        return Vocabulary, (dict(self), self.groups)

    def __missing__(self, word: bytes) -> int:
        return self.first_group + group_of(word, self.groups)


@dataclass
class Words:
    """The vocabulary with each number's class and the log-probability of a word within its number."""

    numbers: Vocabulary
    classes: np.ndarray
    inside: np.ndarray


@dataclass
class WordModel:
    """Log-probabilities of numbered words between two classes.

    ``classes[left, class, right]`` holds the class prediction less the normaliser of the words
    within the class; ``hidden`` has a column for each pair of neighbours, left class first.
    """

    word_classes: np.ndarray
    classes: np.ndarray
    hidden: np.ndarray
    vectors: np.ndarray
    bias: np.ndarray

    def log_probabilities(self, numbers: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        left, right = np.divmod(contexts, CLASSES)
        total = self.classes[left, self.word_classes[numbers], right] + self.bias[numbers]
        for hidden, vectors in zip(self.hidden, self.vectors):
            total += hidden[contexts] * vectors[numbers]
        return total


def ending_of(word: bytes) -> int:
    return crc32(word[-2:]) % ENDING_CLASSES


def group_of(word: bytes, groups: int) -> int:
    return ending_of(word) * groups + crc32(word) % groups


def _group_column(groups: int) -> Column:
    return F.crc32(F.substring("word", -2, 2)) % ENDING_CLASSES * groups + F.crc32("word") % groups


def _word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each distinct word in all ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column("text").to_pylist():
                found.update(letter_words(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"]
            )

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_words(docs: DataFrame, vocabulary: int = VOCABULARY, groups: int = GROUPS) -> Words:
    """Number the ``vocabulary`` most frequent words of ``docs`` and the groups of all others."""
    counts = stored(_word_counts(docs), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(vocabulary).select("word").toArrow()["word"].to_pylist()
    kinds = counts.groupBy(_group_column(groups).alias("part")).agg(F.count("*").alias("kinds")).toArrow()
    others = np.zeros(ENDING_CLASSES * groups)
    others[kinds["part"].to_numpy()] = kinds["kinds"].to_numpy()
    np.subtract.at(others, np.array([group_of(word, groups) for word in top], np.int64), 1)
    own = _FIRST_ENDING - 1
    known = [i + 1 if i < own else _FIRST_ENDING + ending_of(word) for i, word in enumerate(top)]
    shared = _FIRST_ENDING + np.arange(len(others)) // groups
    return Words(
        Vocabulary({word: i + 1 for i, word in enumerate(top)}, groups),
        np.concatenate([[_EDGE], known, shared]).astype(np.int64),
        np.concatenate([np.zeros(len(top) + 1), -np.log(np.maximum(others, 1))]),
    )


def number_words(docs: DataFrame, words: Words) -> DataFrame:
    """``doc_id`` and the numbers of all words of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(words.numbers)
    schema = StructType([docs.schema["doc_id"]]).add("words", ArrayType(IntegerType()))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.__getitem__
        for batch in batches:
            found = [letter_words(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, found)])
            numbers = np.fromiter((find(word) for words in found for word in words), np.int32, ends[-1])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(number, schema)


def _in_context(lists: pa.ListArray, classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, number and neighbouring classes of each word, some words at a time."""
    numbers = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    for at in range(0, len(numbers), _WORDS_AT_ONCE):
        end = min(at + _WORDS_AT_ONCE, len(numbers))
        # One word more on either side, or an edge.
        edges = int(at == 0), int(end == len(numbers))
        around = np.pad(numbers[max(at - 1, 0) : end + 1], edges)
        owner = np.pad(rows[max(at - 1, 0) : end + 1], edges, constant_values=-1)
        found = classes[around]
        left = np.where(owner[:-2] == owner[1:-1], found[:-2], _EDGE)
        right = np.where(owner[2:] == owner[1:-1], found[2:], _EDGE)
        yield rows[at:end], numbers[at:end], left * CLASSES + right


def count_contexts(numbered: DataFrame, words: Words) -> np.ndarray:
    """How often each class stands between each pair of classes: an array [left, class, right]."""
    shared = numbered.sparkSession.sparkContext.broadcast(words.classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for _, numbers, contexts in _in_context(batch.column("words"), shared.value):
                total += np.bincount(contexts * CLASSES + shared.value[numbers], minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    cells = numbered.select("words").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CLASSES**3)
    total[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return total.reshape(CLASSES, CLASSES, CLASSES).transpose(0, 2, 1)


def train_network(counts: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Fit the network to counts[left, class, right].

    Returns its log-probabilities in that shape and the hidden layer of each pair of
    neighbours.  Each step follows the exact gradient over the whole corpus (Adam).  Without
    counts the prediction is uniform, but for what the starting weights say.
    """
    random = np.random.default_rng(0)
    seen = counts.transpose(0, 2, 1).reshape(-1, CLASSES)
    left, right = np.divmod(np.arange(CLASSES**2), CLASSES)
    weight = seen.sum(axis=1, keepdims=True)
    total = max(weight.sum(), 1.0)
    shapes = [(CLASSES, EMBEDDING), (CLASSES, EMBEDDING), (2 * EMBEDDING, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]
    parameters = [random.normal(0, 0.1, s) if len(s) == 2 else np.zeros(s) for s in shapes]
    first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]

    def predict() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        from_left, from_right, inner, inner_bias, outer, outer_bias = parameters
        inputs = np.hstack([from_left[left], from_right[right]])
        hidden = np.tanh(inputs @ inner + inner_bias)
        logits = hidden @ outer + outer_bias
        logits -= logits.max(axis=1, keepdims=True)
        return inputs, hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    for step in range(1, steps + 1):
        inputs, hidden, logs = predict()
        error = (np.exp(logs) * weight - seen) / total
        back = error @ parameters[4].T * (1 - hidden**2)
        to_inputs = (back @ parameters[2].T).reshape(CLASSES, CLASSES, 2 * EMBEDDING)
        gradients = [
            to_inputs.sum(axis=1)[:, :EMBEDDING],
            to_inputs.sum(axis=0)[:, EMBEDDING:],
            inputs.T @ back,
            back.sum(axis=0),
            hidden.T @ error,
            error.sum(axis=0),
        ]
        for p, g, a, b in zip(parameters, gradients, first, second):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            p -= LEARNING_RATE * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    _, hidden, logits = predict()
    return logits.reshape(CLASSES, CLASSES, CLASSES).transpose(0, 2, 1), hidden


def _telling_directions(hidden: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``hidden`` along the directions in which it varies most within classes, scaled to unit spread."""
    seen = counts.transpose(0, 2, 1).reshape(-1, CLASSES)[:, _FIRST_ENDING:]
    total = seen.sum(axis=0)
    means = seen.T @ hidden / np.maximum(total, 1)[:, None]
    spread = hidden.T @ (hidden * seen.sum(axis=1)[:, None]) - means.T @ (means * total[:, None])
    size, axes = np.linalg.eigh(spread / max(total.sum(), 1))
    size, axes = size[-DIRECTIONS:], axes[:, -DIRECTIONS:]
    return (hidden @ axes / np.sqrt(np.maximum(size, 0) + 0.01 * max(size[-1], 1e-6))).T


def _sum_hidden(numbered: DataFrame, words: Words, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of each numbered word and the summed hidden layer around it."""
    shared = numbered.sparkSession.sparkContext.broadcast((words.classes, hidden))
    names = [f"h{i}" for i in range(len(hidden))]
    size = len(words.classes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, hidden = shared.value
        n, sums = np.zeros(size, np.int64), np.zeros((len(hidden), size))
        for batch in batches:
            for _, numbers, contexts in _in_context(batch.column("words"), classes):
                n += np.bincount(numbers, minlength=size)
                for total, values in zip(sums, hidden):
                    total += np.bincount(numbers, values[contexts], size)
        found = np.flatnonzero(n)
        columns = [found, n[found], *sums[:, found]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "n", *names])

    schema = ", ".join(["word long, n long", *[f"{name} double" for name in names]])
    rows = numbered.select("words").mapInArrow(add, schema).groupBy("word")
    found = rows.agg(*[F.sum(name).alias(name) for name in ("n", *names)]).toArrow()
    n, sums = np.zeros(size), np.zeros((len(hidden), size))
    place = found["word"].to_numpy()
    n[place] = found["n"].to_numpy()
    for total, name in zip(sums, names):
        total[place] = found[name].to_numpy()
    return n, sums


def _fit_class(
    n: np.ndarray, sums: np.ndarray, hidden: np.ndarray, seen: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors and biases of the words of one class, and their log-normaliser for each pair of neighbours.

    The vectors start from the mean hidden layer around each word, which is the best choice if
    hidden layers scatter alike around all words.  Each pass then moves them by the difference
    between the means that were observed and those that the model expects.
    """
    total = max(seen.sum(), 1.0)
    middle = hidden @ seen / total
    hidden, sums = hidden - middle[:, None], sums - middle[:, None] * n
    # A word that never occurs still has a chance.
    n = n + 0.5
    vectors = sums / (n + PRIOR)
    bias = np.log(n) - (vectors**2).sum(axis=0) / 2

    def predict(contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        v, b = vectors.astype(np.float32), bias.astype(np.float32)
        for at in range(0, len(contexts), _CONTEXTS_AT_ONCE):
            part = contexts[at : at + _CONTEXTS_AT_ONCE]
            logits = hidden[:, part].T.astype(np.float32) @ v + b
            highest = logits.max(axis=1, keepdims=True)
            chances = np.exp(logits - highest)
            yield part, chances, highest[:, 0] + np.log(chances.sum(axis=1))

    for _ in range(WORD_STEPS):
        expected, around = np.full(len(n), 1e-9), np.zeros_like(vectors)
        for part, chances, _ in predict(np.flatnonzero(seen)):
            weights = (seen[part] / chances.sum(axis=1)).astype(np.float32)
            expected += weights @ chances
            around += (hidden[:, part] * weights).astype(np.float32) @ chances
        vectors = vectors + (sums - around * n / expected) / (n + PRIOR)
        bias = bias + np.log(n / expected)
    normaliser = np.concatenate([logs for _, _, logs in predict(np.arange(len(seen)))])
    return vectors, bias - middle @ vectors, normaliser


def learn_word_model(numbered: DataFrame, words: Words) -> WordModel:
    """Fit the prediction of classes, and of the words within each, to all ``numbered`` texts."""
    counts = count_contexts(numbered, words)
    classes, layer = train_network(counts)
    hidden = _telling_directions(layer, counts)
    n, sums = _sum_hidden(numbered, words, hidden)
    vectors, bias = np.zeros_like(sums), words.inside.copy()
    classes = classes.copy()
    for c in range(_FIRST_ENDING, CLASSES):
        own = np.flatnonzero(words.classes == c)
        fitted = _fit_class(n[own], sums[:, own], hidden, counts[:, c].ravel())
        vectors[:, own] = fitted[0]
        bias[own] += fitted[1]
        classes[:, c] -= fitted[2].reshape(CLASSES, CLASSES)
    return WordModel(words.classes, classes, hidden, vectors.astype(np.float32), bias)


def score_documents(docs: DataFrame, vocabulary: int = VOCABULARY, groups: int = GROUPS) -> DataFrame:
    """Train on all texts of ``docs`` and score each: one row per row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (summed over words, in nats) and
    ``mean_log_probability`` per word, which compares texts of different lengths.  A text
    without words, or NULL, has likelihood 0 and a NULL mean.
    """
    words = learn_words(docs, vocabulary, groups)
    numbered = stored(number_words(docs, words), "numbered-words")
    shared = docs.sparkSession.sparkContext.broadcast(learn_word_model(numbered, words))
    schema = StructType([docs.schema["doc_id"]]).add("n_words", "long").add("log_likelihood", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            lists = batch.column("words")
            total = np.zeros(len(lists))
            for rows, numbers, contexts in _in_context(lists, model.word_classes):
                total += np.bincount(rows, model.log_probabilities(numbers, contexts), len(lists))
            sizes = pc.list_value_length(lists).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(total)], names=schema.names)

    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return numbered.mapInArrow(score, schema).withColumn("mean_log_probability", mean)
