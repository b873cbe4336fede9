"""Every stage of the corpus pipeline on prose, junk, copies, benchmark passages and odd rows, all made up here."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "which of the seven moons of the blue planet turns its dark side to the far sun"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopq", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    texts = {i: prose(rng, 120 + i % 30) for i in range(60)}
    texts |= {100: texts[3], 101: texts[3], 102: "", 103: None, 104: " ".join(["spam $$$ &&&"] * 60)}
    texts |= {105: f"{prose(rng, 90)} {QUESTION} {prose(rng, 40)}", 106: f"{prose(rng, 90)} 4111 1111 1111 1111 {prose(rng, 40)}"}
    rows = [(i, t, "en" if i % 7 else None, "web", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None)], DOCUMENTS)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, QUESTION), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def ids(df):
    return sorted(r["doc_id"] for r in df.where("doc_id IS NOT NULL").select("doc_id").collect())


def test_stages_take_out_what_they_are_for_and_nothing_else(spark, corpus, folder):
    corpus.write.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    found = ids(out)
    assert set(found) == set(range(60)) | {106} and len(found) == len(set(found))
    assert out.where(F.size("ids") != F.col("n_ids")).isEmpty() and out.where("n_ids < 100").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_takes_odd_rows_extra_columns_and_nothing(spark, corpus, folder, name, stage):
    """A column may have the name of a working column; an empty table gives an empty result."""
    extra = corpus.withColumn("_m", F.lit("x")).withColumn("ids", F.lit(1)).withColumn("component_id", F.lit(2))
    last = name == corpus_pipeline.STAGES[-1][0]
    for docs in (corpus, extra):
        out = stage(spark, docs, folder)
        assert last or out.columns == docs.columns
        assert set(ids(out)) <= set(ids(corpus)) and out.count() >= 60
    assert stage(spark, corpus.limit(0), folder).isEmpty()
