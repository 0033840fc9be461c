"""Operators that judge whole documents."""

from itertools import combinations

import numpy as np

from corpus_pipeline import keep_known_languages
from tests.llm.rows import ODD_TEXTS, documents, prose
from tidemark.llm import near_dedup
from tidemark.llm.decontaminate import find_contamination, remove_contamination
from tidemark.llm.language_id import identify_languages, train_language_model
from tidemark.llm.licenses import TEMPLATES, scan_licenses
from tidemark.llm.lm_score import CLASSES, learn_word_model, learn_words, number_words, score_documents
from tidemark.llm.near_dedup import near_duplicates, shingles
from tidemark.llm.quality import quality_verdicts, text_statistics
from tidemark.llm.words import letter_words


def labelled(spark):
    english = documents(spark, [prose(i, 60) for i in range(40)])
    german = documents(spark, [prose(100 + i, 60, "de") for i in range(40)], "de")
    return english.unionAll(german.withColumn("doc_id", german.doc_id + 100))


def test_languages_of_unseen_and_mixed_texts(spark):
    model = train_language_model(labelled(spark))
    texts = [prose(500, 50), prose(501, 50, "de"), prose(502, 70, "de") + " " + prose(503, 30), *ODD_TEXTS]
    got = identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:3]] == ["en", "de", "de"]
    assert got[0].lang_shares == {"en": 1.0}
    assert 0.5 < got[2].score < 0.9 and set(got[2].lang_shares) == {"de", "en"}
    assert [r.lang_pred for r in got[3:7]] == ["und"] * 4 and got[3].score == 0
    assert got[9].lang_pred != "und"


def test_a_model_without_labels_knows_nothing(spark):
    docs = documents(spark, ["some text"], None)
    got = identify_languages(docs, train_language_model(docs)).first()
    assert (got.lang_pred, got.score) == ("und", 0.0)


def test_documents_stay_if_known_languages_explain_them(spark):
    mixed = " ".join(prose(600 + i, 40, lang) for i, lang in enumerate(["en", "de", "fr"]))
    french = documents(spark, [prose(200 + i, 60, "fr") for i in range(40)], "fr")
    unlabelled = documents(spark, [mixed, prose(700, 60, "xx"), "### 123 ###", None], None)
    docs = labelled(spark).unionAll(french).unionAll(unlabelled)
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 121
    assert [r.text for r in kept.where("lang IS NULL").collect()] == [mixed]


def test_without_labels_all_documents_with_letters_stay(spark):
    texts = [prose(1, 50), "ñ", *ODD_TEXTS]
    kept = keep_known_languages(spark, documents(spark, texts, None), "").orderBy("doc_id").collect()
    assert [r.text for r in kept] == [t for t in texts if t and any(map(str.isalpha, t))]


def test_contamination_is_found_and_removed(spark):
    item, short = prose(1, 25), "Three Short WORDS"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (None, prose(2, 15))], "item_id long, text string")
    part = " ".join(item.split()[5:15])
    texts = [f"before it {part.upper()}, after it", "three, short; words!", " ".join(item.split()[:9]), *ODD_TEXTS]
    docs = documents(spark, texts)
    for block_chars in (10**6, 10):
        got = {r.doc_id: r for r in find_contamination(docs, benchmark, block_chars).collect()}
        assert (got[0].span_starts, got[0].span_ends, got[0].items) == ([2], [12], ["1"])
        assert (got[1].span_starts, got[1].span_ends, got[1].items) == ([0], [3], ["2"])
        assert all(not got[i].items for i in range(2, len(texts))) and len(got) == len(texts)
    left = remove_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [r.text for r in left] == texts[2:]
    cut = remove_contamination(docs, benchmark, unit="spans").orderBy("doc_id").collect()
    assert cut[0].text == "before it , after it" and cut[1].text == "!" and [r.text for r in cut[2:]] == texts[2:]


def test_rows_with_equal_or_missing_ids_stay_apart(spark):
    items = [prose(1, 12), prose(2, 12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(1, items[0]), (1, "x " + items[1]), (None, items[1]), (None, "nothing"), (None, "nothing"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (sorted(map(repr, find_contamination(docs, benchmark, n).collect())) for n in (10**6, 10))
    assert len(one) == len(rows) and many == one


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 150).split()
    texts = [prose(2, 80), *ODD_TEXTS]
    for k in range(25):  # copies with ever more changed words, some near each other only
        copy = list(base)
        for i in range(k):
            copy[(i * 37 + k) % 150] = f"changed{k}x{i}"
        texts.append(" ".join(copy))
    sets = [set(shingles(t, 2).tolist()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(documents(spark, texts), shingle_words=2).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == group
    assert [r.kept for r in got] == [g == i for i, g in enumerate(group)]
    assert [r.n_shingles for r in got] == list(map(len, sets))


def test_min_and_max_estimate_similarity():
    a, b = shingles(prose(1, 400), 2), shingles(" ".join(prose(1, 400).split()[:300]), 2)
    assert near_dedup.PERMUTATIONS * 2 == near_dedup.BANDS * near_dedup.BAND_VALUES
    assert (near_dedup._bands([a, a])[0] == near_dedup._bands([a])[0]).all()
    assert (near_dedup._bands([a]) == near_dedup._bands([b])).mean() < 0.6


def test_quality_counts_and_outliers(spark):
    text = "one two three four five six\n\none two three four five six\n# one"
    row = text_statistics(documents(spark, [text])).first()
    counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
    assert counts == (14, 48, 1, 1, 12)
    junk = " ".join(f"{w}#$%&*" for w in prose(9, 60).split())
    texts = [prose(i, 60) for i in range(300)] + [junk, "too short", *ODD_TEXTS]
    got = {r.doc_id: r for r in quality_verdicts(documents(spark, texts)).collect()}
    assert sum(got[i].kept for i in range(300)) == 300
    assert not got[300].kept and not got[300].base_failed
    assert got[301].base_failed and all(got[302 + i].base_failed for i in range(len(ODD_TEXTS)))


def test_one_extreme_statistic_rejects_a_document(spark):
    words = prose(900, 1000).split()
    outliers = {  # made up so that each is unusual in a single statistic
        "word length": " ".join("".join(words[i : i + 4]) for i in range(0, 400, 4)),
        "symbols": " ".join(w[: -(len(w) // 3)] + "#" * (len(w) // 3) if len(w) > 2 else w for w in words),
        "repeated lines": "\n".join(f"ander\nander\n{w}{i}" for i, w in enumerate(words[:60])),
        "repeated words": " ".join(words[:500] + words[:97] + words[597:]),
    }
    docs = documents(spark, [prose(i, 60) for i in range(300)] + list(outliers.values()))
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert all(got[i].kept for i in range(300))
    assert {name: (got[300 + i].base_failed, got[300 + i].kept) for i, name in enumerate(outliers)} == dict.fromkeys(
        outliers, (False, False)
    )


def test_small_languages_are_judged_too(spark):
    junk = " ".join(f"{w}#$%&*" for w in prose(9, 60).split())  # made up
    long_words = [" ".join("".join(prose(50 * k + i, 8).split()) for i in range(20)) for k in range(20)]
    small = documents(spark, [*long_words, junk], "xx")
    for others in (300, 30):
        docs = small.unionAll(documents(spark, [prose(i, 60) for i in range(others)]).selectExpr("doc_id + 100", "* except (doc_id)"))
        assert [r.doc_id for r in quality_verdicts(docs).where("NOT kept").collect()] == [20]


def test_license_notices(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    )
    texts = ["x y The MIT License, the mit license", f"code {notice} more", notice[:40], *ODD_TEXTS]
    got = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 3, 6, ["mit"])
    assert got[1].labels == ["bsd"] and got[1].base_labels == [] and got[1].score == 1.0
    assert all(r.labels == [] and r.first_word is None for r in got[2:])


def test_every_notice_of_a_file_is_found(spark):
    notices = [text for _, _, text in TEMPLATES]
    pairs = [(a, b) for a in range(len(notices)) for b in range(a)]
    texts = [" code ".join(notices), *[f"{notices[a]} code {notices[b]}" for a, b in pairs]]
    got = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert got[0].labels == sorted({label for label, _, _ in TEMPLATES})
    for row, (a, b) in zip(got[1:], pairs):
        assert {TEMPLATES[a][0], TEMPLATES[b][0]} <= set(row.labels)


def test_licences_by_name_identifier_and_version(spark):
    gpl = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    clauses = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    )
    third = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. "
    )
    expected = {
        "// SPDX-License-Identifier: MIT": ["mit"],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause) AND Zlib */": ["bsd", "bsd-3-clause", "gpl", "gpl-2.0", "zlib"],
        "SPDX-License-Identifier: unknown OR MIT": [],
        "SPDX-License-Identifier:": [],
        "BSD 3-Clause License": ["bsd", "bsd-3-clause"],
        clauses.format(""): ["bsd", "bsd-2-clause"],
        clauses.format(third): ["bsd", "bsd-3-clause"],
        gpl.format("", 2): ["gpl", "gpl-2.0"],
        gpl.format("", 3): ["gpl", "gpl-3.0"],
        gpl.format("Lesser ", 3): ["gpl", "lgpl"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "This program is made available under the terms of the Eclipse Public License 2.0": ["epl"],
        "We met the authors of this software, who will be held in high regard.": [],
    }
    got = scan_licenses(documents(spark, list(expected))).orderBy("doc_id").collect()
    assert {text: row.labels for text, row in zip(expected, got)} == expected


def test_shuffled_words_score_lower(spark):
    sentence = "the cat sat on the mat and the dog lay by the door while rain fell on the roof"
    texts = [sentence] * 30 + [" ".join(sorted(sentence.split())), *ODD_TEXTS]
    got = score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert got[0].mean_log_probability > got[30].mean_log_probability + 0.5
    assert got[31].n_words == 0 and got[31].log_likelihood == 0 and got[31].mean_log_probability is None
    assert abs(got[0].log_likelihood / got[0].n_words - got[0].mean_log_probability) < 1e-9


def test_word_probabilities_sum_to_one_and_scores_to_their_sum(spark):
    texts = [prose(i, 80) for i in range(30)] + ODD_TEXTS
    docs = documents(spark, texts)
    words = learn_words(docs, vocabulary=200, groups=2)
    model = learn_word_model(number_words(docs, words), words)
    every = np.arange(len(words.classes))
    for context in (0, 1, 5 * CLASSES + 90, CLASSES**2 - 1):
        chances = np.exp(model.log_probabilities(every, np.full(len(every), context)) - words.inside)
        assert abs(chances.sum() - 1) < 1e-4

    got = score_documents(docs, vocabulary=200, groups=2).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        numbers = [0, *[words.numbers[word] for word in letter_words(text)], 0]
        classes = words.classes[numbers]
        total = sum(
            model.log_probabilities(np.array([n]), np.array([left * CLASSES + right]))[0]
            for left, n, right in zip(classes, numbers[1:-1], classes[2:])
        )
        assert row.n_words == len(numbers) - 2
        assert abs(row.log_likelihood - total) <= 1e-3 * max(1, abs(total))


def test_rare_words_are_told_apart_by_their_neighbours(spark):
    # Both words occur equally often and end alike, so only what stands around them differs.
    texts = [f"{prose(i, 60)} the pelican flew away {prose(100 + i, 60)} his lexican spoke up" for i in range(40)]
    common = " ".join(f"common{i}" for i in range(CLASSES)) + " "
    docs = documents(spark, ["the pelican flew away", "the lexican flew away", common * 50, *texts])
    words = learn_words(docs)
    assert words.classes[words.numbers[b"pelican"]] == words.classes[words.numbers[b"lexican"]]
    right, wrong = score_documents(docs).orderBy("doc_id").limit(2).collect()
    assert right.log_likelihood > wrong.log_likelihood + 1


def test_empty_tables(spark):
    none = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [find_contamination(none, benchmark), near_duplicates(none), quality_verdicts(none), scan_licenses(none)]
    results += [score_documents(none), identify_languages(none, train_language_model(none))]
    assert [r.count() for r in results] == [0] * 6
    assert find_contamination(documents(spark, ["a"]), benchmark).first()["items"] == []
