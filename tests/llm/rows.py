"""Small document tables for the tests (all texts are made up for the tests)."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_lines long, score double, kept boolean"
SYLLABLES = {
    "en": ["th", "ing", "er", "and", "ou", "sh"],
    "de": ["sch", "ung", "ein", "ü", "cht", "pf"],
    "fr": ["eau", "ç", "oi", "lle", "è", "que"],
    "xx": ["zk", "wv", "jyx", "bq", "kk", "vug"],
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def documents(spark, texts, lang="en"):
    """``texts`` as documents 0, 1, ..., with extra columns whose names operators use themselves."""
    rows = [(i, text, lang, "web", None, 0.5, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Texts that are missing, empty, blank, without letters, very long or repeated.
ODD_TEXTS = [None, "", " \n\t\n", "### 123 ###", "\U0001f600 ñ", "a", "word " * 30_000, "same text", "same text"]
