"""From raw documents to token files: the stages of the training corpus.

Each stage takes all documents that the one before kept.  ``run`` writes every
stage's result as Parquet in the shared folder and hands on what it reads back,
so a stage that fails can be repeated alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.decontamination import benchmark_leaks
from leadlens.llm.language import fit_filters, in_known_language
from leadlens.llm.mixing import mix_sources
from leadlens.llm.set_join import similar_groups
from leadlens.llm.tables import saved, table
from leadlens.llm.token_files import tokens_of


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or in none of the languages that the corpus marks."""
    return in_known_language(docs, fit_filters(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = similar_groups(docs, k=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more."""
    leaks = benchmark_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents, so that sources have their target weights."""
    copies = mix_sources(docs).where("size > 0").groupBy("doc_id").agg(F.round(F.max(F.col("taken") / F.col("size"))).alias("copies"))
    copies = copies.where("copies > 0").select("doc_id", F.expr("explode(sequence(1, int(copies)))").alias("copy"))
    return docs.join(copies.select("doc_id"), "doc_id").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; return each document's place and digest in them."""
    return tokens_of(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark leaks", without_benchmarks),
    ("source mix", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
