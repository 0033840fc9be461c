"""Finding licence notices by where their rare words stand.

Of each licence template, the words that are rarest over all files are looked up in a file.
They make up so much of the template that a notice close enough to it holds at least one of
them in place.  Wherever one stands, the template is compared word by word, and its label
counts if enough of it is there together with its mandatory phrase.  Short phrases that name
a licence are found as well, and so are the identifiers in SPDX lines.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import letter_words
from tidemark.llm.workers import with_text_columns

#: Phrases that name a licence, and its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Other names of licences; they add a label but do not count as places.
NAMES = {
    "bsd 2 clause": "bsd-2-clause",
    "2 clause bsd": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "3 clause bsd": "bsd-3-clause",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
}

#: The words that start an SPDX line, and the labels of the identifiers that may follow.
SPDX_START = "SPDX-License-Identifier"
SPDX_IDENTIFIERS = {
    "AGPL-3.0": "agpl",
    "AGPL-3.0-only": "agpl",
    "AGPL-3.0-or-later": "agpl",
    "Apache-2.0": "apache",
    "BSD-2-Clause": "bsd-2-clause",
    "BSD-3-Clause": "bsd-3-clause",
    "BSL-1.0": "boost",
    "CC-BY-4.0": "cc-by",
    "CC-BY-NC-4.0": "cc-by-nc",
    "CC-BY-SA-4.0": "cc-by-sa",
    "CC0-1.0": "cc0",
    "EPL-1.0": "epl",
    "EPL-2.0": "epl",
    "GPL-2.0": "gpl-2.0",
    "GPL-2.0-only": "gpl-2.0",
    "GPL-2.0-or-later": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "GPL-3.0-only": "gpl-3.0",
    "GPL-3.0-or-later": "gpl-3.0",
    "ISC": "isc",
    "LGPL-2.1": "lgpl",
    "LGPL-2.1-only": "lgpl",
    "LGPL-2.1-or-later": "lgpl",
    "LGPL-3.0": "lgpl",
    "LGPL-3.0-only": "lgpl",
    "LGPL-3.0-or-later": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}
#: Words that join identifiers to an expression.
SPDX_JOINS = "AND OR"

#: Labels of versions, and the label of all versions that comes with each.
FAMILIES = {"bsd-2-clause": "bsd", "bsd-3-clause": "bsd", "gpl-2.0": "gpl", "gpl-3.0": "gpl"}

#: Notices as their licences word them: label, mandatory phrase, text.
TEMPLATES = [
    (
        "mit",
        "permission is hereby granted free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    (
        "apache",
        "under the apache license",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("apache", "under the apache license", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "redistribution and use in source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "bsd-2-clause",
        "with the distribution this software is provided by",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution. "
        "This software is provided by",
    ),
    (
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software",
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission",
    ),
    (
        "boost",
        "any person or organization obtaining a copy of the software",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license",
    ),
    ("cc-by", "creative commons attribution", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "cc by 4 0", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    (
        "cc0",
        "has waived all copyright and related or neighboring rights",
        "has waived all copyright and related or neighboring rights to",
    ),
    (
        "gpl",
        "gnu general public license",
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation",
    ),
    (
        "gpl-2.0",
        "gnu general public license as published by the free software foundation either version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
    ),
    (
        "gpl-3.0",
        "gnu general public license as published by the free software foundation either version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ),
    (
        "isc",
        "with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "mpl",
        "mozilla public license",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "free and unencumbered software",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "in no event will the authors be held liable",
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software",
    ),
]

#: Share of a template's words that must stand in place.
MIN_SHARE = 0.8
#: Words by which places may shift within a notice.
SLACK = 2
#: Places at which a template is compared in one go.
COMPARED_AT_ONCE = 10_000

SCANNED = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.list_(pa.string()),
    "labels": pa.list_(pa.string()),
    "score": pa.float64(),
}


class TemplateIndex:
    """Words of all templates with their positions, and how rare each word is."""

    def __init__(self, rarity: dict[bytes, float] | None = None):
        self.vocabulary: dict[bytes, int] = {}
        number = lambda text: [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in letter_words(text)]
        self.phrases = [(number(phrase), label) for phrase, label in PHRASES.items()]
        self.names = [(number(name), label) for name, label in NAMES.items()]
        self.spdx_start, self.spdx_joins = number(SPDX_START), number(SPDX_JOINS)
        self.spdx = {tuple(number(identifier)): label for identifier, label in SPDX_IDENTIFIERS.items()}
        self.templates = [(label, number(phrase), np.array(number(text))) for label, phrase, text in TEMPLATES]
        rarity = rarity or {}
        self.rarity = {i: rarity.get(word, math.inf) for word, i in self.vocabulary.items()}
        # A file without the first word of any of these phrases' rarest words cannot match.
        needed = [words for words, _ in self.phrases + self.names] + [phrase for _, phrase, _ in self.templates]
        needed.append(self.spdx_start)
        rarest = {max(words, key=lambda w: self.rarity[w]) for words in needed}
        self.needed = [word for word, i in self.vocabulary.items() if i in rarest]
        self.lookups = [self._lookup(words) for _, _, words in self.templates]

    def _lookup(self, words: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The rarest words of a template with their positions, more than may be out of place."""
        chosen, covered = [], 0
        for word in sorted(set(words.tolist()), key=lambda i: (-self.rarity[i], i)):
            if len(words) - covered < MIN_SHARE * len(words):
                break
            chosen.append((word, np.flatnonzero(words == word)))
            covered += len(chosen[-1][1])
        return chosen

    def scan(self, text: str | None) -> tuple:
        words = letter_words(text)
        present = set(words)
        if present.isdisjoint(self.needed):
            return len(words), 0, None, None, [], [], 0.0
        number = self.vocabulary.get
        ids = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        starts, base = [], set()
        for phrase, label in self.phrases:
            found = _places(ids, phrase)
            starts += found.tolist()
            base |= {label} if len(found) else set()
        shares = dict.fromkeys(base, 1.0)
        known = {self.vocabulary[w] for w in present if w in self.vocabulary}
        for label, share in chain(self._named(ids, known), self._matches(ids, known)):
            for each in {label, FAMILIES.get(label, label)}:
                shares[each] = max(share, shares.get(each, 0.0))
        first, last = (min(starts), max(starts)) if starts else (None, None)
        return len(words), len(starts), first, last, sorted(base), sorted(shares), max(shares.values(), default=0.0)

    def _named(self, ids: np.ndarray, known: set[int]) -> Iterator[tuple[str, float]]:
        """Labels of licences that the text names, also in SPDX lines."""
        for name, label in self.names:
            if known.issuperset(name) and len(_places(ids, name)):
                yield label, 1.0
        if not known.issuperset(self.spdx_start):
            return
        longest = max(map(len, self.spdx))
        for at in _places(ids, self.spdx_start) + len(self.spdx_start):
            while True:
                following = tuple(ids[at : at + longest].tolist())
                size = next((n for n in range(len(following), 0, -1) if following[:n] in self.spdx), 0)
                if not size:
                    break
                yield self.spdx[following[:size]], 1.0
                at += size
                if at == len(ids) or ids[at] not in self.spdx_joins:
                    break
                at += 1

    def _matches(self, ids: np.ndarray, known: set[int]) -> Iterator[tuple[str, float]]:
        """Labels of templates that stand in the text, with the share of their words in place."""
        for (label, phrase, words), lookup in zip(self.templates, self.lookups):
            phrases = _places(ids, phrase) if known.issuperset(phrase) else []
            if not len(phrases):
                continue
            shifts = np.arange(-SLACK, SLACK + 1)
            found = [np.flatnonzero(ids == word)[:, None] - positions for word, positions in lookup if word in known]
            starts = np.unique(np.concatenate([np.zeros(0, np.int64), *[x.ravel() for x in found]])[:, None] + shifts)
            # The first phrase that does not begin before the notice must end within it.
            following = np.append(phrases, len(ids) + len(words))[np.searchsorted(phrases, starts - SLACK)]
            starts = starts[following + len(phrase) <= starts + len(words) + SLACK]
            padded = np.pad(ids, len(words) + 2 * SLACK)
            best = 0.0
            for i in range(0, len(starts), COMPARED_AT_ONCE):
                areas = starts[i : i + COMPARED_AT_ONCE, None] + np.arange(len(words)) + len(words) + 2 * SLACK
                in_place = np.zeros(areas.shape, bool)
                for shift in shifts:
                    in_place |= padded[areas + shift] == words
                best = max(best, float(in_place.mean(axis=1).max()))
            if best >= MIN_SHARE:
                yield label, best


def _places(ids: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of ``phrase`` stand one after the other."""
    starts = np.flatnonzero(ids[: max(0, len(ids) - len(phrase) + 1)] == phrase[0])
    for k, word in enumerate(phrase):
        starts = starts[ids[starts + k] == word]
    return starts


def _word_rarity(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of each licence word over all ``docs``."""
    vocabulary = frozenset(TemplateIndex().vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Counter(), 0
        for batch in batches:
            total += batch.num_rows
            for text in batch.column("text").to_pylist():
                found.update(vocabulary.intersection(letter_words(text)))
        names = [None, *found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), pa.array([total, *found.values()], pa.int64())], names=["word", "n"]
        )

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {row["word"] and bytes(row["word"]): row["n"] for row in counts.collect()}
    total = found.pop(None, 0)
    return {word: math.log1p(total / found.get(word, 0.5)) for word in vocabulary}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in each document, one row per row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, without regard to the case
    of A-Z.  ``n_base`` counts the places of phrases that name a licence, ``first_word`` and
    ``last_word`` are the first and last of these (words from 0, NULL without any), and
    ``base_labels`` their labels.  ``labels`` adds those of matched notices, other names and
    SPDX lines, which are read up to the first unknown identifier; the label of a version, such
    as ``gpl-3.0``, comes with that of its family.
    ``score`` is the largest share of a notice or name that was found.  A NULL text has no words.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(_word_rarity(docs)))

    def scan(texts: list[str | None]) -> dict[str, list]:
        rows = [index.value.scan(text) for text in texts]
        return {name: [row[i] for row in rows] for i, name in enumerate(SCANNED)}

    return with_text_columns(docs, scan, SCANNED, keep=["doc_id"])
