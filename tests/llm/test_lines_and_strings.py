"""Line dedup and removal of repeated strings against brute force."""

from collections import defaultdict

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from tidemark.llm import suffix_dedup
from tidemark.llm.line_dedup import drop_shared_lines
from tidemark.llm.suffix_dedup import remove_repeats


def test_shared_lines_stay_in_the_last_document_alone(spark):
    shared, rare, short = prose(1, 20), prose(2, 20), "short line"
    texts = [f"{prose(10 + i, 12)}\n  {shared.upper()}\t\n{short}\n{shared}" for i in range(6)]
    texts += [rare] * 4 + [shared] + ODD_TEXTS
    got = {r.doc_id: r for r in drop_shared_lines(documents(spark, texts)).collect()}
    for i in range(6):
        assert got[i].text == f"{prose(10 + i, 12)}\n{short}" and (got[i].n_lines, got[i].n_dropped) == (4, 2)
    assert [got[i].text for i in range(6, 10)] == [rare] * 4
    assert got[10].text == shared and got[10].n_dropped == 0
    assert [got[11 + i].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_a_document_of_shared_lines_becomes_empty(spark):
    got = drop_shared_lines(documents(spark, [prose(1, 20)] * 5)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [""] * 4 + [prose(1, 20)]


def test_empty_table(spark):
    assert drop_shared_lines(documents(spark, [])).count() == 0
    assert remove_repeats(documents(spark, [])).count() == 0


def brute_force(texts, window):
    raw = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for i, data in enumerate(raw):
        for k in range(len(data) - window + 1):
            places[data[k : k + window]].append((i, k))
    removed = [bytearray(len(data)) for data in raw]
    for found in places.values():
        if len(found) > 1:
            for i, k in found:
                removed[i][k : k + window] = b"\1" * window
    return [bytes(b for b, gone in zip(data, mask) if not gone) for data, mask in zip(raw, removed)]


def repeated_texts():
    passage = prose(3, 120)
    texts = [prose(20 + i, 60) + passage + prose(40 + i, 60) for i in range(5)]
    edited = passage.split()
    edited[60] = "changed"
    odd = [None, "", "a" * 700, "é" * 150, passage[:199], passage[:200]]
    return texts + [" ".join(edited), prose(4, 90), prose(4, 90), passage[200:420] * 2] + odd


def test_repeated_strings_equal_brute_force(spark):
    texts = repeated_texts()
    got = remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in got] == brute_force(texts, 200)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)


def test_suffixes_that_part_early_are_not_tied():
    data = np.frombuffer(prose(5, 100).encode(), np.uint8)
    assert len(suffix_dedup._tied_suffixes(data, np.array([0, 50, 101]), 200)) == 0
    assert sorted(suffix_dedup._tied_suffixes(np.tile(data[:300], 2), np.array([0, 7, 300]), 200)) == [0, 2]


def test_anchors_with_many_surroundings_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "LARGE_ANCHOR", 1)
    texts = repeated_texts()
    got = remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in got] == brute_force(texts, 200)
