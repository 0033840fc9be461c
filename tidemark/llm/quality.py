"""Quality rules for texts: fixed limits, then robust outliers within language and source.

Each text is reduced to a few counts by SQL functions alone.  Per language and source, the
minimum-covariance-determinant method estimates what is usual: starting from medians, it
repeatedly takes the three quarters of the documents nearest to the current centre and
estimates centre and covariance from these.  Documents too far from the centre by
Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import ASCII_SPACE, let, text_or_empty
from tidemark.llm.storage import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
#: Share of a group's documents that the estimates rest on.
CORE_SHARE = 0.75
STEPS = 3
#: Sources with fewer documents in a language are judged together, and languages with fewer by all documents.
MIN_GROUP = 200
#: The group of all documents.
EVERYTHING = 0
#: Chance that a document of a normal population is rejected.
REJECT_CHANCE = 1e-9
#: Statistics and their least spread.  Seven times the spread rejects a document by one statistic
#: alone: twice the usual word length, 22% symbols (tables have about 11%), 50% repeated lines,
#: or 19% repeated words, just below the fixed limit.
FEATURES = {"log_word_length": 0.1, "symbols": 0.032, "dup_lines": 0.072, "repeat_words": 0.027}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines`` and ``n_repeat_words`` of each whole text.

    Words are separated by ASCII white space.  ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_lines`` all lines with a word, and ``n_repeat_words`` the words
    inside five-word windows that occur more than once in the text.  A NULL text has no words.
    """
    text = text_or_empty()
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    counts = let(hashes, lambda h: F.struct(F.size(h).alias("words"), _repeated(h).alias("repeated")))
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    stripped = F.length(F.translate(text, ASCII_SPACE, ""))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return docs.withColumns({"_words": counts, "_lines": line_counts}).withColumns(
        {
            "n_words": F.col("_words.words").cast("long"),
            "word_chars": stripped.cast("long"),
            "n_symbols": symbols.cast("long"),
            "n_lines": F.col("_lines.all").cast("long"),
            "n_dup_lines": (F.col("_lines.all") - F.col("_lines.distinct")).cast("long"),
            "n_repeat_words": F.col("_words.repeated").cast("long"),
        }
    ).drop("_words", "_lines")


def _repeated(hashes: Column) -> Column:
    """Words covered by windows that occur at least twice: equal windows are neighbours once sorted."""
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)])
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(window(i).alias("hash"), i.alias("start"))))
    twice = lambda s: F.filter(
        s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"])
    )
    places = let(windows, lambda s: F.sort_array(F.transform(twice(s), lambda x: x["start"])))
    reach = lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.get(p, i + 1) - x))
    covered = let(places, lambda p: F.aggregate(reach(p), F.lit(0), lambda total, n: total + n))
    return F.when(F.size(hashes) < WINDOW_WORDS, F.lit(0)).otherwise(covered)


def _features() -> dict[str, Column]:
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "log_word_length": F.log1p(share("word_chars", "n_words")),
        "symbols": share("n_symbols", "word_chars"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeat_words": share("n_repeat_words", "n_words"),
    }


def _chi_square_tail(x: float, dimensions: int) -> float:
    """Chance that a chi-square variable of an even number of dimensions exceeds ``x``."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dimensions // 2))


def _chi_square_limit(tail: float, dimensions: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square_tail(middle, dimensions) > tail else (low, middle)
    return low


def _factored(moments: DataFrame, scale: float) -> DataFrame:
    """Centre and unit-triangular factors of the covariance, from which distances follow."""
    names = list(FEATURES)
    factors: dict[tuple[int, int], Column] = {}
    out = moments
    for j, name in enumerate(names):
        spread = scale * F.col(f"c{j}{j}") + F.lit(FEATURES[name] ** 2)
        for k in range(j):
            spread = spread - factors[j, k] * factors[j, k] * F.col(f"d{k}")
        out = out.withColumn(f"d{j}", spread)
        for i in range(j + 1, len(names)):
            shared = scale * F.col(f"c{j}{i}")
            for k in range(j):
                shared = shared - factors[i, k] * factors[j, k] * F.col(f"d{k}")
            out = out.withColumn(f"l{i}{j}", shared / F.col(f"d{j}"))
            factors[i, j] = F.col(f"l{i}{j}")
    keep = [f"m{j}" for j in range(len(names))] + [f"d{j}" for j in range(len(names))]
    return stored(out.select("group", *keep, *[f"l{i}{j}" for i, j in factors]), "group-estimates")


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their group's centre."""
    parts: list[Column] = []
    for i, name in enumerate(FEATURES):
        part = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            part = part - F.col(f"l{i}{k}") * parts[k]
        parts.append(part)
    distance = sum((part * part / F.col(f"d{i}") for i, part in enumerate(parts)), F.lit(0.0))
    return rows.join(estimates, "group", "left").select(*[rows[c] for c in rows.columns], distance.alias("distance"))


def _moments(rows: DataFrame) -> DataFrame:
    names = list(FEATURES)
    means = [F.avg(name).alias(f"m{i}") for i, name in enumerate(names)]
    spreads = [F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i in range(len(names)) for j in range(i, len(names))]
    return rows.groupBy("group").agg(*means, *spreads)


def _start(rows: DataFrame) -> DataFrame:
    """Medians, and variances from median absolute deviations."""
    names = list(FEATURES)
    centres = stored(
        rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5).alias(f"m{i}") for i, n in enumerate(names)]),
        "group-medians",
    )
    deviations = [F.percentile_approx(F.abs(F.col(n) - F.col(f"m{i}")), 0.5).alias(f"s{i}") for i, n in enumerate(names)]
    spreads = rows.join(centres, "group").groupBy("group").agg(*deviations)
    columns = {f"c{i}{j}": F.lit(0.0) for i in range(len(names)) for j in range(i + 1, len(names))}
    columns |= {f"c{i}{i}": (1.4826 * F.col(f"s{i}")) ** 2 for i in range(len(names))}
    return centres.join(spreads, "group").withColumns(columns)


def _grouped(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the ``group`` they are judged in, and the rows that each group's estimates rest on.

    Languages too small for estimates of their own are judged by those over all documents.
    As usual word lengths differ between languages, these take them relative to the
    language's median.
    """
    rows = rows.withColumns(
        {"own": F.xxhash64("lang", F.lit("source"), "source"), "language": F.xxhash64("lang", F.lit("rest"))}
    )
    sizes = rows.groupBy("own", "language").agg(F.count_if(~F.col("base_failed")).alias("n"))
    is_small = F.col("n") < MIN_GROUP
    together = F.sum(F.when(is_small, F.col("n"))).over(Window.partitionBy("language"))
    group = F.when(~is_small, F.col("own")).when(together >= MIN_GROUP, F.col("language")).otherwise(F.lit(EVERYTHING))
    groups = stored(sizes.select("own", group.cast("long").alias("group")), "groups")
    rows = rows.join(groups, "own")
    judged = rows.where(~F.col("base_failed"))
    alone = F.col("group") == EVERYTHING
    if groups.where(alone).isEmpty():
        return rows, judged
    lengths = stored(
        judged.groupBy("language").agg(F.percentile_approx("log_word_length", 0.5).alias("usual_length")), "word-lengths"
    )
    relative = F.col("log_word_length") - F.col("usual_length")
    everything = judged.join(lengths, "language").withColumns(
        {"log_word_length": relative, "group": F.lit(EVERYTHING).cast("long")}
    )
    rows = rows.join(lengths, "language", "left").withColumn(
        "log_word_length", F.when(alone, relative).otherwise(F.col("log_word_length"))
    )
    return rows, judged.where(~alone).unionByName(everything.select(judged.columns))


def quality_verdicts(docs: DataFrame, reject_chance: float = REJECT_CHANCE) -> DataFrame:
    """One row per row of ``docs``: its id, counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts with fewer than ten words or with more than a fifth of their
    words in repeated five-word windows.  The others are compared within their language and
    source, a missing language or source being one of its own; sources with few documents in
    a language are taken together, and languages with few documents are compared with all.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    rows = stored(
        text_statistics(docs.select("doc_id", "text", "lang", "source"))
        .select("doc_id", "lang", "source", *counts, base_failed.alias("base_failed"))
        .withColumns(_features()),
        "text-statistics",
    )
    rows, judged = _grouped(rows)

    dimensions = len(FEATURES)
    limit = _chi_square_limit(1 - CORE_SHARE, dimensions)
    # The nearest documents understate the spread; this factor makes up for it in a normal population.
    scale = CORE_SHARE / (1 - _chi_square_tail(limit, dimensions + 2))
    estimates = _factored(_start(judged), 1.0)
    for _ in range(STEPS):
        distances = _with_distance(judged, estimates)
        core = distances.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE).alias("core"))
        nearest = distances.join(core, "group").where(F.col("distance") <= F.col("core"))
        estimates = _factored(_moments(nearest), scale)
    usual = F.coalesce(F.col("distance") <= _chi_square_limit(reject_chance, dimensions), F.lit(True))
    return _with_distance(rows, estimates).select(
        "doc_id", *counts, "base_failed", "distance", (~F.col("base_failed") & usual).alias("kept")
    )
