"""Language identification for texts that may mix languages.

A model holds, for each language, the probabilities of hashed letter trigrams.  For each
text, expectation-maximisation estimates the share of its words that each language
accounts for, and languages are taken out of the mixture while that costs less likelihood
than the penalty on its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workers import with_text_columns

BUCKETS = 1 << 16
UNDETERMINED = "und"
#: Labelled documents per language that a model is fitted on, about.
SAMPLE_PER_LANGUAGE = 20_000
#: Log-likelihood that one more language in a text must gain, besides half the log of its words.
PENALTY = 5.0
EM_ROUNDS = 8
#: Columns that a prediction adds.
PREDICTED = {
    "lang_pred": pa.string(),
    "score": pa.float64(),
    "lang_shares": pa.map_(pa.string(), pa.float64()),
    "known_share": pa.float64(),
}

_SLICE_CHARS = 2_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts in slices of bounded size, so that temporary arrays stay small; a text is never cut."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= _SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter: its hashed trigram, its word's number and its text's number."""
    lower = [text.lower() for text in texts]
    codes = np.frombuffer((" " + " ".join(lower)).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    before = np.concatenate([codes[:1], codes[:-1]])
    earlier = np.concatenate([before[:1], before[:-1]])
    hashed = codes * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77) + earlier * np.uint32(0xC2B2AE3D)
    places = np.flatnonzero(letter)
    word = np.cumsum(letter[1:] > letter[:-1])[places - 1] - 1
    ends = np.cumsum([len(text) + 1 for text in lower])
    return (hashed[places] >> np.uint32(16)).astype(np.int64), word, np.searchsorted(ends, places, "left")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # trigram bucket x language

    def mixtures(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The share of each language in each text, and of words that any language explains.

        A language explains a word if it makes its trigrams likelier than evenly drawn ones.
        A text without letters has zeros.
        """
        shares, known = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        if not self.languages:
            return shares, known
        grams, word, text = _trigrams(texts)
        if not len(grams):
            return shares, known
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        likelihood = np.add.reduceat(self.log_probabilities[grams], firsts, axis=0).astype(np.float64)
        owner = text[firsts]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        shares[owner[starts]] = _select(likelihood, starts)
        by_chance = -np.log(BUCKETS) * np.diff(firsts, append=len(grams))
        explained = (likelihood.max(axis=1) > by_chance).astype(float)
        known[owner[starts]] = np.add.reduceat(explained, starts) / np.diff(starts, append=len(owner))
        return shares, known


def _fit(likelihood: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture shares and log-likelihood per text by expectation-maximisation.

    ``likelihood`` has the log-likelihood of each word in each language, ``starts`` the
    first word of each text and ``allowed`` the languages that a text may use.
    """
    sizes = np.diff(np.append(starts, len(likelihood)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    top = np.where(allowed[owner], likelihood, -np.inf).max(axis=1)
    scaled = np.exp(likelihood - top[:, None])
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_ROUNDS):
        joint = scaled * shares[owner]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, starts, axis=0) / sizes[:, None]
    mixed = top + np.log((scaled * shares[owner]).sum(axis=1))
    return shares, np.add.reduceat(mixed, starts)


def _select(likelihood: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares of the language set with the best penalised likelihood."""
    sizes = np.diff(np.append(starts, len(likelihood)))
    penalty = PENALTY + 0.5 * np.log(sizes)
    languages = likelihood.shape[1]
    shares, best = _fit(likelihood, starts, np.ones((len(starts), languages), bool))
    alone = np.add.reduceat(likelihood, starts, axis=0)
    # No set can beat the full mixture, so a lone language within one penalty of it wins.
    single = best - alone.max(axis=1) < penalty
    shares[single] = np.eye(languages)[alone[single].argmax(axis=1)]
    allowed = np.ones((len(starts), languages), bool)
    open_texts = np.flatnonzero(~single)
    while len(open_texts):
        trial = allowed[open_texts].copy()
        weakest = np.where(trial, shares[open_texts], np.inf).argmin(axis=1)
        trial[np.arange(len(open_texts)), weakest] = False
        words = np.concatenate([np.arange(starts[t], starts[t] + sizes[t]) for t in open_texts])
        firsts = np.concatenate([[0], np.cumsum(sizes[open_texts])[:-1]])
        fewer, value = _fit(likelihood[words], firsts, trial)
        better = best[open_texts] - value < penalty[open_texts]
        open_texts, fewer, value, trial = open_texts[better], fewer[better], value[better], trial[better]
        shares[open_texts], best[open_texts], allowed[open_texts] = fewer, value, trial
        open_texts = open_texts[trial.sum(axis=1) > 1]
    return shares


def train_language_model(
    docs: DataFrame, learn: Column | None = None, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on the texts and ``lang`` values of ``docs``.

    Only rows where ``learn`` holds and text, id and language are known are used, about
    ``sample_per_language`` of each language, chosen by a hash of ``doc_id``.  Without such
    rows the model knows no language.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    known = known if learn is None else known.where(learn)
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    languages = sorted(sizes)
    rate = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < rate[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for part in _slices(texts.tolist()):
                    total += np.bincount(_trigrams(part)[0], minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = (
        sample.mapInPandas(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``lang_shares`` and ``known_share``.

    ``lang_pred`` is the language with the largest share of the whole text and ``score``
    that share.  ``known_share`` is the share of words that fit any of the languages.  A NULL
    text, one without letters, or a model without languages gives ``und``, score 0, no
    shares and a known share of 0.  Only ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> dict[str, list]:
        model = shared.value
        names, scores, shares, known = [], [], [], []
        for part in _slices(texts):
            mixtures, explained = model.mixtures(part)
            known += explained.tolist()
            for row in mixtures:
                found = {model.languages[i]: float(row[i]) for i in np.flatnonzero(row > 0)}
                name = max(found, key=found.get, default=UNDETERMINED)
                names.append(name)
                scores.append(min(1.0, found.get(name, 0.0)))
                shares.append(list(found.items()))
        return {"lang_pred": names, "score": scores, "lang_shares": shares, "known_share": known}

    return with_text_columns(docs, predict, PREDICTED)
