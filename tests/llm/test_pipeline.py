"""Every stage of the corpus pipeline on small documents made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose

BENCHMARK = "Which made up question has exactly this many words in its text today"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q1", BENCHMARK), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(spark, texts):
    """Documents with columns that the operators would add themselves."""
    return documents(spark, texts).withColumns({"dropped_runs": F.lit("mine"), "known_share": F.lit(7), "n_lines": F.lit(77).cast("long")})


def test_stages_keep_the_columns_and_clean_documents(spark, folder):
    shared = prose(500, 20)
    clean = [prose(i, 60) for i in range(8)]
    texts = [f"{text}\n{shared}" for text in clean] + [clean[0] + " end", f"{prose(40, 30)} {BENCHMARK} x\n{shared}", "123 ###", *ODD_TEXTS]
    docs = rows(spark, texts)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names, name
        kept[name] = {r.doc_id: r for r in after.collect()}
        assert all((r.dropped_runs, r.known_share, r.n_lines, r.score) == ("mine", 7, 77, 0.5) for r in kept[name].values())
        assert set(range(1, 8)) <= kept[name].keys(), name
        docs = after
    assert 10 not in kept["language identification"]
    assert [kept["line dedup"][i].text for i in range(8)] == clean
    assert 0 in kept["near-duplicate removal"] and 8 not in kept["near-duplicate removal"]
    assert 9 in kept["near-duplicate removal"] and 9 not in kept["benchmark decontamination"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == kept["benchmark decontamination"].keys()


def test_the_whole_pipeline(spark, folder):
    texts = [prose(i, 60) for i in range(5)] + ODD_TEXTS
    rows(spark, texts).write.mode("overwrite").parquet(os.path.join(folder, "documents.parquet"))
    assert set(range(5)) <= {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
