"""Each stage of the corpus pipeline on a small made-up corpus, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

GOOD, BAD = [f"river{k}" for k in range(400)], ["buy", "click", "$$$", "!!!", "now"]


def text_of(rng, good):
    return " ".join(rng.choice(GOOD if good else BAD) for _ in range(rng.randint(60, 120)))


@pytest.fixture(scope="module")
def corpus(documents):
    rng = random.Random(7)
    passage = " ".join(f"shared{k}" for k in range(30))
    rows = [(i, text_of(rng, i % 3 > 0), rng.choice(["en", "de"]), rng.choice("ab")) for i in range(300)]
    rows += [(1000, rows[1][1], "en", "a"), (1001, f"{text_of(rng, True)} {passage}", "en", "a"), (1002, f"{text_of(rng, True)} {passage} {text_of(rng, True)}", "en", "b"),
             (1003, None, "en", "a"), (1004, "", None, None), (None, text_of(rng, True), "en", "a"), (1005, "river1 river2 " * 30_000, "en", "b"), rows[2]]
    return documents(rows).withColumns({"mix": F.lit("kept"), "a.b": F.lit(1), "keys": F.lit(None).cast("string")})


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_stage_rejects_the_bad_and_keeps_the_good(spark, corpus, location):
    kept = corpus_pipeline.drop_low_quality(spark, corpus, location)
    assert kept.columns == corpus.columns
    ids = [i for i in by_id(kept) if i is not None and i < 300]
    assert sum(i % 3 > 0 for i in ids) >= 195 and sum(i % 3 == 0 for i in ids) <= 5


def test_duplicate_stage_keeps_the_first(spark, corpus, location):
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus, location)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == corpus.columns and len(set(ids)) == len(ids)
    assert {1, 2, None, 1005} <= set(ids) and 1000 not in ids and (1003 in ids) + (1004 in ids) == 1


def test_passage_stage_cuts_the_later_copy(spark, corpus, location):
    before, after = by_id(corpus), by_id(found := corpus_pipeline.drop_repeated_passages(spark, corpus, location))
    assert found.columns == corpus.columns and 1000 not in after
    assert after[1001].text == before[1001].text and "shared3" not in after[1002].text and after[1002].n_chars == len(after[1002].text)
    assert (after[1003].text, after[1004].text, after[1001].mix) == (None, "", "kept")


def test_mixing_stage_only_repeats_or_drops_whole_rows(spark, corpus, location):
    found = corpus_pipeline.mix_sources(spark, corpus, location)
    assert found.columns == corpus.columns and 0 < found.count()
    assert {str(r) for r in found.collect()} <= {str(r) for r in corpus.collect()}


def test_encoding_stage_returns_every_row(spark, corpus, location):
    assert corpus_pipeline.encode(spark, corpus, location).count() == corpus.count()


def test_whole_pipeline_and_an_empty_table(spark, corpus, location, tmp_path):
    spark.read.parquet(f"{location}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    corpus.drop("a.b").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 100
    empty = corpus.filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, location).count() == 0
