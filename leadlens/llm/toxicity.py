"""Toxicity scores from gradient-boosted trees over a few dense text features.

The features are densities of insulting terms, how close such terms stand to
the second person, and rates of capitals, punctuation and disguised spelling.
The term list is a short seed list plus the words and word stems that labelled
examples show to be typical of toxic texts, so that it covers their languages.
Isotonic regression turns the trees' output into calibrated scores.  Half of the
examples teach the terms, a quarter the trees and a quarter the calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.tables import saved, table
from leadlens.llm.words import PLAIN, slices, text_bytes, word_codes

#: Labelled texts that the model learns from, at most (a sample by a hash of the text).
SAMPLE_TEXTS = 30_000
#: Learned terms kept, the most frequent first.
MOST_TERMS = 5_000
STEM = 4

#: General insults, as a start for the term list.
INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "pathetic", "worthless", "disgusting")
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "usted", "ustedes", "ti", "tus",
)
FEATURES = (
    "log_words", "term_rate", "terms", "distinct_terms", "near_second_person", "second_person_rate",
    "capital_rate", "punctuation_rate", "exclamation_rate", "disguised_rate",
)


def term_codes(words: tuple[str, ...] | list[str]) -> np.ndarray:
    return np.unique(word_codes(pa.array(words, pa.string()), PLAIN)[0])


def _stems(part: pa.Array) -> np.ndarray:
    """Hashes of word stems, kept apart from hashes of whole words."""
    return word_codes(part, PLAIN, stem=STEM)[0] ^ np.uint64(0xA5A5A5A5)


def _member(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(codes), bool)
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word and stem, the texts of a slice that have it: all, and toxic ones."""
    for batch in batches:
        labels = np.asarray(batch["label"].to_pylist(), np.int64)
        for row, part in slices(batch["text"]):
            part = pc.utf8_lower(part)
            codes, bounds = word_codes(part, PLAIN)
            owner = np.repeat(np.arange(len(part)), np.diff(bounds))
            pairs = np.unique(np.stack([np.r_[codes, _stems(part)], np.r_[owner, owner].astype(np.uint64)]), axis=1)
            term, at, n = np.unique(pairs[0], return_index=True, return_counts=True)
            if len(term):
                toxic = np.add.reduceat(labels[row + pairs[1].astype(np.int64)], at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term.view(np.int64)), pa.array(n), pa.array(toxic)], ["term", "texts", "toxic"]
                )


def learn_terms(examples: DataFrame, most: int = MOST_TERMS) -> np.ndarray:
    """Hashes of words and stems at least 20 times as common in toxic texts as in others."""
    totals = examples.agg(F.count("*"), F.sum("label")).first()
    toxic, clean = totals[1] or 0, totals[0] - (totals[1] or 0)
    seed = term_codes(INSULTS)
    if not toxic or not clean:
        return seed
    counts = examples.select("text", "label").mapInArrow(_term_counts, "term long, texts long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where("toxic >= 4")
    often = (F.col("toxic") / toxic) >= 20 * (F.col("texts") - F.col("toxic") + 0.5) / clean
    rows = counts.where(often).orderBy(F.desc("toxic"), "term").limit(most).select("term").toPandas()
    return np.unique(np.r_[seed, rows["term"].to_numpy(np.int64).view(np.uint64)])


def text_features(part: pa.Array, terms: np.ndarray, reach: int = 5) -> np.ndarray:
    """One row of FEATURES per text; null and empty texts give zeros."""
    raw, cuts = text_bytes(part)
    size = np.diff(cuts)

    def per_text(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(marks)][ends])

    lower = pc.utf8_lower(part)
    codes, bounds = word_codes(lower, PLAIN)
    hit = _member(codes, terms) | _member(_stems(lower), terms)
    person = _member(codes, term_codes(SECOND_PERSON))
    owner = np.repeat(np.arange(len(part)), np.diff(bounds))
    at = np.flatnonzero(person)
    close = np.zeros(len(codes), bool)
    if len(at):
        for side in (np.searchsorted(at, np.arange(len(codes))), np.searchsorted(at, np.arange(len(codes)), side="right") - 1):
            nearest = at[np.clip(side, 0, len(at) - 1)]
            close |= (np.abs(nearest - np.arange(len(codes))) <= reach) & (owner[nearest] == owner)
    words = per_text(np.ones(len(codes), bool), bounds)
    new = np.zeros(len(codes), bool)
    places = np.flatnonzero(hit)
    if len(places):
        new[places[np.unique(np.stack([owner[places].astype(np.uint64), codes[places]]), axis=1, return_index=True)[1]]] = True
    letter = ((raw | 32) >= 97) & ((raw | 32) <= 122) | (raw >= 128)
    mark = (raw > 32) & (raw < 127) & ~letter & ~((raw >= 48) & (raw <= 57))
    disguised = np.zeros(len(raw), bool)  # a digit or sign between two letters, as in "id1ot"
    if len(raw) > 2:
        disguised[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & (raw[1:-1] > 32) & (raw[1:-1] != 39) & (raw[1:-1] != 45)
    terms_in, length, many = per_text(hit, bounds), np.maximum(size, 1), np.maximum(words, 1)
    return np.column_stack([
        np.log1p(words), terms_in / many, terms_in, per_text(new, bounds), per_text(hit & close, bounds),
        per_text(person, bounds) / many, per_text((raw >= 65) & (raw <= 90), cuts) / length, per_text(mark, cuts) / length,
        per_text(raw == 33, cuts) / length, per_text(disguised, cuts) / many,
    ]).astype(float)


def _features(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for _, part in slices(batch["text"]) for row in text_features(part, terms).tolist()]
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(rows, pa.list_(pa.float64()))], [*rest, "values"])


@dataclass
class ToxicityModel:
    terms: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float  # the score of every text where the examples hold one class only

    def score(self, docs: DataFrame) -> DataFrame:
        """All columns of ``docs`` but ``text``, and ``score`` from 0 to 1, which replaces a column of that name.

        Null and empty texts have features of 0 and score what such texts do.
        """
        kept = [f"`{c}`" for c in docs.columns if c not in ("text", "score")]
        if self.trees is None:
            return docs.select(*kept, F.lit(self.base).alias("score"))
        # packed, so that no column clashes with those of the models
        found = self.trees.transform(_vectors(docs.select(F.struct(*kept).alias("row"), "text"), self.terms))
        found = self.calibration.transform(found.withColumn("raw_score", vector_to_array("probability")[1]))
        return found.select("row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def _vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    kept = [f for f in docs.schema if f.name != "text"]
    values = docs.mapInArrow(partial(_features, terms=terms), T.StructType([*kept, T.StructField("values", T.ArrayType(T.DoubleType()))]))
    return values.withColumn("features", array_to_vector("values")).drop("values")


def fit_toxicity(examples: DataFrame, sample: int = SAMPLE_TEXTS, rounds: int = 20) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (0 or 1); rows with another or no label teach nothing."""
    examples = examples.where("label in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double"))
    total = examples.count()
    code = F.xxhash64("text")
    if total > sample:
        examples = examples.where(F.pmod(code, F.lit(1 << 30)) < int(sample / total * (1 << 30)))
    examples = saved(examples.withColumn("part", F.pmod(F.shiftright(code, 31), F.lit(4))), "toxicity-examples")
    terms = learn_terms(examples.where("part < 2"))
    base = examples.agg(F.avg("label")).first()[0] or 0.0
    vectors = saved(_vectors(examples, terms), "toxicity-vectors")
    classes = vectors.where("part >= 2").groupBy("part").agg(F.countDistinct("label").alias("n")).where("n = 2").count()
    if classes < 2:
        return ToxicityModel(terms, None, None, float(base))
    trees = GBTClassifier(maxIter=rounds, maxDepth=4, seed=1, labelCol="label", featuresCol="features").fit(vectors.where("part = 2"))
    rest = trees.transform(vectors.where("part = 3")).withColumn("raw_score", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw_score", labelCol="label", predictionCol="calibrated").fit(rest)
    return ToxicityModel(terms, trees, calibration, float(base))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fourth of the labels is held out from learning."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held)
    model = fit_toxicity(docs.join(labels, "doc_id"))
    found = model.score(docs)
    return found.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
