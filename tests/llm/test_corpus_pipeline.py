"""The corpus pipeline and each of its stages, on made-up documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    items = [(i, prose(900 + i, 30)) for i in range(5)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def documents(spark, prose):
    rows = [(i, prose(i, 60, lang), lang, "ab"[i % 2], 0) for i, lang in enumerate(["en", "de", "fr"] * 20)]
    return spark.createDataFrame(rows, SCHEMA)


def with_texts(spark, documents, *texts):
    return documents.union(spark.createDataFrame([(1000 + i, t, None, "a", 0) for i, t in enumerate(texts)], SCHEMA))


def added(df):
    return sorted(r["doc_id"] for r in df.where("doc_id >= 1000").collect())


def test_language_stage(spark, documents, folder, prose):
    docs = with_texts(spark, documents, None, "", "12 34 !", "Жълтата дюля беше щастлива", prose(70, 40, "de"))
    kept = corpus_pipeline.known_language(spark, docs, folder)
    assert kept.columns == docs.columns and kept.where("doc_id < 1000").count() == 60 and added(kept) == [1004]


def test_language_stage_keeps_a_corpus_without_marks(spark, documents, folder):
    docs = with_texts(spark, documents, None, "12 34 !", "ж").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, folder)
    assert kept.where("doc_id < 1000").count() == 60 and added(kept) == [1002]


def test_near_copies_stage(spark, documents, folder):
    first = documents.where("doc_id = 0").first()["text"]
    kept = corpus_pipeline.one_of_each(spark, with_texts(spark, documents, first, first + " more", "", "", None), folder)
    assert kept.where("doc_id < 1000").count() == 60 and added(kept) == [1002, 1003, 1004]


def test_benchmark_stage(spark, documents, folder, prose):
    leak = f"{prose(71, 20)} {prose(902, 30)} {prose(72, 20)}"
    kept = corpus_pipeline.without_benchmarks(spark, with_texts(spark, documents, leak, prose(73, 20), None), folder)
    assert kept.where("doc_id < 1000").count() == 60 and added(kept) == [1001, 1002]


def test_mixing_stage(spark, documents, folder):
    mixed = corpus_pipeline.mixed(spark, with_texts(spark, documents, None, " "), folder)
    assert mixed.columns == documents.columns and added(mixed) == []
    copies = mixed.groupBy("doc_id").count().collect()
    assert copies and all(r["count"] <= 2 for r in copies)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("marked", [True, False])
def test_whole_pipeline(spark, documents, folder, tmp_path, marked):
    docs = documents if marked else documents.withColumn("lang", F.lit(None).cast("string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r["doc_id"] for r in found}) > 40
    assert sum(r["n_tokens"] for r in found) > 60 * len(found)
