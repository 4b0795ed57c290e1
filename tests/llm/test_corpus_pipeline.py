"""Each stage of the corpus pipeline drops what it should and nothing else; the whole run handles odd and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


def text(start, n=60):
    return " ".join(f"w{k}" for k in range(start, start + n))


@pytest.fixture()
def folder(spark, workdir):
    """A benchmark of one item, and labels that are too few for a model."""
    spark.createDataFrame([(1, text(9000, 20))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", None, None) for k, t in enumerate(texts)], DOCUMENTS)


ODD = [text(0), text(0), text(1), text(500) + " " + text(9000, 20), text(2000), None, "", None, "two words"]


def test_one_of_each_group_of_copies_stays(spark, folder):
    docs = documents(spark, ODD)
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [0, 3, 4, 5, 6, 7, 8]


def test_documents_with_test_items_go(spark, folder):
    assert ids(corpus_pipeline.drop_leaks(spark, documents(spark, ODD), folder)) == [0, 1, 2, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("stage,label,bad", [(corpus_pipeline.drop_toxic, "toxic", 1), (corpus_pipeline.keep_good, "quality", 0)])
def test_filters_agree_with_labels(spark, stage, label, bad):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    kept = stage(spark, docs, root).select("doc_id", F.lit(True).alias("kept"))
    shares = labels.join(kept, "doc_id", "left").groupBy(label).agg(F.avg(F.coalesce("kept", F.lit(False)).cast("int")).alias("kept"))
    share = {r[label]: r.kept for r in shares.collect()}
    assert share[bad] < 0.2 and share[1 - bad] > 0.99


def test_a_run_packs_what_is_left(spark, folder):
    documents(spark, ODD).write.parquet(f"{folder}/documents.parquet")
    with pytest.warns(UserWarning, match="no quality model"):
        packed = corpus_pipeline.run(spark, folder)
    assert sorted({r.doc_id for r in packed.collect()}) == [0, 4, 5, 6, 7, 8]
    # All fit in one sequence, without gaps.
    places = sorted((r.offset, r.length) for r in packed.collect())
    assert packed.select("sequence_id").distinct().count() == 1
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0


def test_a_run_over_no_documents(spark, folder):
    documents(spark, ODD).limit(0).write.parquet(f"{folder}/documents.parquet")
    with pytest.warns(UserWarning, match="no quality model"):
        assert corpus_pipeline.run(spark, folder).isEmpty()
