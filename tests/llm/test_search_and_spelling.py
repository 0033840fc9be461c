"""Copied passages, hard negatives and spelling variants against brute force (all rows are made up)."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from tidemark.llm.copied_passages import drop_copied_passages
from tidemark.llm.hard_negatives import Range, SortedLists, mine_hard_negatives
from tidemark.llm.spelling_variants import count_words, group_variants, spelling_variants
from tidemark.llm.word_runs import RunHashes, word_hashes


def without_earlier(rows, window=50):
    """What stays of each ``(doc_id, text)``, by comparing every window with every other."""
    words = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for doc_id, found in words:
        for k in range(len(found) - window + 1):
            key = tuple(found[k : k + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    kept = []
    for doc_id, found in words:
        gone = [False] * len(found)
        for k in range(len(found) - window + 1):
            if first[tuple(found[k : k + window])] < doc_id:
                gone[k : k + window] = [True] * window
        kept.append(b" ".join(w for w, g in zip(found, gone) if not g).decode())
    return kept


def passage_texts():
    passage = prose(1, 130)
    texts = [f"{prose(10 + i, 40)} {passage} {prose(30 + i, 70)}" for i in range(6)]
    cut = passage.split()
    texts += [" ".join(cut[:50]), " ".join(cut[:49]), " ".join(cut[20:75]) + "\n\tend", " ".join(cut[60:] + cut[:60])]
    edited = [*cut[:64], "changed", *cut[65:]]
    return [*texts, " ".join(edited), "same " * 300, "same " * 120, f"a b\x1c {passage}", *ODD_TEXTS]


def test_copied_passages_equal_brute_force(spark):
    texts = passage_texts()
    got = drop_copied_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in got] == without_earlier(list(enumerate(texts)))
    assert all(r.n_words - r.n_removed == len(r.kept.encode().split()) for r in got)
    assert sum(r.n_removed for r in got) > 1000


def test_passages_of_rows_with_repeated_or_missing_ids(spark):
    passage, other = prose(2, 80), prose(3, 80)
    rows = [(1, passage), (1, passage), (2, passage), (2, other), (None, passage), (3, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.lit("a"))
    got = sorted((str(r.doc_id), r.kept) for r in drop_copied_passages(docs).collect())
    assert got == sorted([("1", passage), ("1", passage), ("2", ""), ("2", other), ("None", passage), ("3", "")])


def test_word_hashes_do_not_depend_on_where_a_text_stands():
    texts = [prose(4, 30).encode(), b"", b" \x0b ", "é x  y".encode(), prose(4, 30).encode()]
    hashes, counts = word_hashes(texts)
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (hashes[:30] == hashes[-30:]).all() and len(set(hashes.tolist())) == len({w for t in texts for w in t.split()})
    runs = RunHashes(hashes)
    assert runs.between(np.array([3]), np.array([20])) == runs.between(np.array([len(hashes) - 27]), np.array([len(hashes) - 10]))


def test_long_texts_are_hashed_in_slices(monkeypatch):
    text = f"{prose(5, 400)} {'long' * 50}".encode()
    whole, _ = word_hashes([text])
    monkeypatch.setattr("tidemark.llm.word_runs._SLICE", 97)
    sliced, counts = word_hashes([text])
    assert (whole == sliced).all() and counts.tolist() == [401]


VECTORS = "vec_id long, embedding array<float>, label int, row string"


def vector_rows():
    draw = random.Random(7)
    rows = [(i, [draw.gauss(0, 0.2) + (d == i % 4) for d in range(6)], i % 3, "x") for i in range(160)]
    rows += [(200 + i, rows[5][1], i % 3, None) for i in range(12)]  # a vector that many rows share
    rows += [(300, None, 1, None), (301, [None] * 6, 1, None), (302, [math.nan] * 6, 1, None), (303, [math.inf] * 6, 1, None)]
    return rows + [(310, [0.0] * 6, 2, None), (320, [], 0, None), (330, [1.0], 1, None), (None, [1.0] * 6, 1, None), (340, [1.0] * 6, None, None)]


def brute_force_negatives(rows):
    usable = [
        (i, [math.floor(256 * x) for x in v] + [0] * (6 - len(v)), label)
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, vector, label in usable:
        if i % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, v, other in usable)
            for score, j, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
                near = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
                found += [(i, j, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(near)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    rows = spark.createDataFrame(vector_rows(), VECTORS)
    got = mine_hard_negatives(rows, F.col("vec_id") % 10 == 0)
    exact = [(r[0], [float(x) if x is not None else x for x in r[1]] if r[1] is not None else None, *r[2:]) for r in rows.collect()]
    assert sorted(map(tuple, got.collect())) == brute_force_negatives(exact)


def test_the_walk_stops_early_with_the_same_result():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-50, 50, (3000, 3))
    vectors[:10] *= 20
    lists = SortedLists(vectors, np.arange(3000))
    anchor = np.array([3, -2, 0])
    (rows, scores), = lists.best(anchor, np.ones(3000, bool), [Range(-(10**9), 10**9)], 5)
    every = vectors @ anchor
    best = np.lexsort((np.arange(3000), -every))[:5]
    assert rows.tolist() == best.tolist() and scores.tolist() == every[best].tolist()


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def grouped(counts, ratio=5):
    near = defaultdict(set)
    for a in counts:
        for b in counts:
            if len(a) == len(b):
                close = sum(x != y for x, y in zip(a, b)) == 1
            else:
                short, long = sorted((a, b), key=len)
                close = len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
            if close:
                near[a].add(b)
    form = {}
    for word in counts:
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows, key=lambda r: r[0])


def test_variants_equal_brute_force(spark):
    draw = random.Random(11)
    words = {"".join(draw.choices("abÿ\U0001f600", k=draw.randint(1, 5))) for _ in range(300)} | {"aaaa", "aaaaa", "aaaaaa"}
    counts = {word: int(10 ** draw.uniform(0, 4)) for word in sorted(words)}
    rows = [(word, n, 0) for word, n in counts.items()] + [(None, 5, 0), ("", 5, 0)]
    got = group_variants(spark.createDataFrame(rows, "word string, n long, id long"))
    assert sorted(map(tuple, got.collect())) == grouped(counts)


def test_words_are_counted_over_all_texts(spark):
    docs = documents(spark, ["Letters, LETTERS\nletters ÀÉletters", "letters letterz short", *ODD_TEXTS])
    assert {r.word: r.n for r in count_words(docs, min_count=1).collect()} == {"letters": 4, "letterz": 1, "ÀÉletters": 1}
    got = {r.word: (r.form, r.n) for r in spelling_variants(documents(spark, ["planets " * 50 + "planet " * 6])).collect()}
    assert got == {"planets": (None, 50), "planet": ("planets", 6)}
    assert spelling_variants(documents(spark, [])).count() == 0


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        group_variants(spark.createDataFrame([("a", 1)], "word string, n long"), min_ratio=1)
