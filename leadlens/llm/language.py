"""Language identification with n-gram filters that answer for all languages at once.

One Bloom filter per language would need one lookup per language.  Here the
filters are bit-sliced: each slot of one shared table holds a bit per language,
and combining the slots of an n-gram gives every language that has it.  A
text's n-grams are counted per language, the counts are corrected for the false
positives that each filter's fill predicts, and the largest decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.tables import table
from leadlens.llm.words import PLAIN, mix, slices, text_bytes

#: Texts of each language that the filters learn from, about at most (a sample by a hash of the text).
SAMPLE_TEXTS = 20_000
#: N-grams kept for each language, the most frequent first.
LANGUAGE_GRAMS = 20_000
HASHES = 3
UNKNOWN = "und"

_LETTERS = PLAIN.copy()
_LETTERS[48:58] = 0


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four bytes of each text in lower case, anything but letters read as a space.

    Returns them as numbers and, for each text, the index of its first one.
    Runs of spaces count once; texts are padded with one space at both ends.
    """
    raw, cuts = text_bytes(pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " "))
    text = np.maximum(_LETTERS[raw], 0).astype(np.uint32)
    blank = text == 0
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep[cuts[:-1][cuts[:-1] < len(raw)]] = True
    first = np.r_[0, np.cumsum(keep)][cuts]
    text = text[keep]
    gram = (text[:-3] << 24) | (text[1:-2] << 16) | (text[2:-1] << 8) | text[3:] if len(text) > 3 else text[:0]
    n = np.maximum(np.diff(first) - 3, 0)
    at = np.repeat(first[:-1] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
    return gram[at], np.r_[0, np.cumsum(n)]


@dataclass
class LanguageFilters:
    """Slots of one bit per language, eight languages to a plane."""

    languages: list[str]
    planes: np.ndarray  # (planes, slots), uint8
    usual: int  # the most frequent language, for texts that tell nothing

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], usual: str) -> LanguageFilters:
        languages = sorted(grams)
        most = max((len(g) for g in grams.values()), default=1)
        slots = 1 << max(10, int(np.ceil(np.log2(8 * most))))
        planes = np.zeros((-(-len(languages) // 8), slots), np.uint8)
        for i, language in enumerate(languages):
            for slot in cls._slots(grams[language], slots):
                planes[i // 8, slot] |= np.uint8(1 << i % 8)
        return cls(languages, planes, languages.index(usual) if languages else -1)

    @staticmethod
    def _slots(grams: np.ndarray, slots: int) -> Iterator[np.ndarray]:
        code = mix(grams.astype(np.uint64) + np.uint64(1))
        for i in range(HASHES):
            yield ((code >> np.uint64(21 * i)) & np.uint64(slots - 1)).astype(np.int64)

    def shares(self, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams that the language has, corrected."""
        n = np.diff(first)
        owner = np.repeat(np.arange(len(n)), n)
        slots = list(self._slots(grams, self.planes.shape[1]))
        shares = []
        for plane in self.planes:
            held = plane[slots[0]]
            for slot in slots[1:]:
                held = held & plane[slot]
            counts = np.bincount(owner * 256 + held, minlength=256 * len(n)).reshape(-1, 256)
            bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
            fill = np.unpackbits(plane[:, None], axis=1, bitorder="little").mean(axis=0) ** HASHES
            share = counts @ bits / np.maximum(n, 1)[:, None]
            shares.append(np.clip((share - fill) / np.maximum(1 - fill, 1e-9), 0, 1))
        return np.concatenate(shares, axis=1)[:, : len(self.languages)] if shares else np.zeros((len(n), 0))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].to_pylist()
        for row, part in slices(batch["text"]):
            grams, first = byte_grams(part)
            own = np.array(languages[row : row + len(part)])
            for language in sorted(set(own)):
                take = np.repeat(own == language, np.diff(first))
                gram, n = np.unique(grams[take], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"],
                )


def fit_filters(examples: DataFrame, sample: int = SAMPLE_TEXTS, keep: int = LANGUAGE_GRAMS) -> LanguageFilters:
    """Learn filters from ``text`` and ``lang``; rows lacking either teach nothing.

    ``sample`` bounds the texts learned from and ``keep`` the n-grams, both for
    each language by itself: one with fewer texts teaches with all of them,
    however large the table.  An n-gram belongs to the language that uses it
    most, and to those that use it at least half as often.
    """
    examples = examples.where("text is not null and lang is not null").select("text", "lang")
    large = examples.groupBy("lang").count().where(F.col("count") > sample).collect()
    if large:
        parts = F.create_map(*(F.lit(x) for r in large for x in (r["lang"], int(sample / r["count"] * (1 << 30)))))
        part = F.coalesce(parts[F.col("lang")], F.lit(1 << 30))
        examples = examples.where(F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30)) < part)
    counts = examples.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = counts.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    rate = rate.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where("rate >= 0.5 * most and n > 1")
    best = rate.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    rows = best.where(F.col("place") <= keep).select("lang", "gram", "n").toPandas()
    grams = {str(language): g["gram"].to_numpy(np.uint64) for language, g in rows.groupby("lang")}
    usual = str(rows.groupby("lang")["n"].sum().idxmax()) if len(rows) else ""
    return LanguageFilters.build(grams, usual)


def _guess(texts: pa.Array, filters: LanguageFilters) -> tuple[list[str], list[float], list[bool]]:
    """Language and score of each text of a column, and whether it has n-grams to judge by."""
    names, scores, judged = [], [], []
    for _, part in slices(texts):
        grams, first = byte_grams(part)
        judged += (np.diff(first) > 0).tolist()
        shares = filters.shares(grams, first)
        for text, share in zip(part.to_pylist(), shares, strict=True):
            if not len(share) or not text or not any(map(str.isalpha, text)):
                names.append(UNKNOWN)
                scores.append(0.0)
            else:
                best = int(share.argmax()) if share.max() > 0 else filters.usual
                names.append(filters.languages[best])
                scores.append(float(share[best]))
    return names, scores, judged


def _predict(batches: Iterator[pa.RecordBatch], filters: LanguageFilters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores, _ = _guess(batch["text"], filters)
        columns = [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])


def _recognised(batches: Iterator[pa.RecordBatch], filters: LanguageFilters, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if filters.languages:
            found = zip(*_guess(batch["text"], filters), strict=True)
            kept = [n != UNKNOWN and (s >= least or not judged) for n, s, judged in found]
        else:
            kept = [any(map(str.isalpha, text or "")) for text in batch["text"].to_pylist()]
        yield batch.filter(pa.array(kept, pa.bool_()))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text.

    ``und`` with score 0 stands for a null text, one without letters, or filters
    that learned no language.  Repeated ids stay repeated.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_predict, filters=filters), f"doc_id {kind}, lang_pred string, score double"
    )


def in_known_language(docs: DataFrame, filters: LanguageFilters, least: float = 0.1) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in a known language with a score of at least ``least``.

    A text whose only word is one ASCII letter has no n-gram to judge by and is
    kept.  Filters that learned no language reject only texts without letters.
    """
    return docs.mapInArrow(partial(_recognised, filters=filters, least=least), docs.schema)


def held_out(fold: int, folds: int) -> F.Column:
    """Whether a document is kept from learning, by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the languages marked on four fifths of them."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    filters = fit_filters(docs.where(~held_out(0, 5)))
    found = identify_languages(docs, filters)
    return found.select("doc_id", held_out(0, 5).alias("held_out"), "lang_pred", "score")
