"""Removing passages that occur more than once, byte for byte, anywhere in a corpus.

Every byte starts a suffix of its document, and a passage repeats where two
suffixes agree in their first ``least`` bytes.  Sorting all suffixes at once
would take many times the corpus, so they are sorted one bucket at a time, and
most never enter a bucket.  A difference cover decides that: it holds 12 of every
133 positions, such that any two suffixes meet two of them at one common
distance below 133.

1. *Ranks of the cover sample.*  Only the sample is sorted at first: does the
   text that follows a position occur again?  A suffix can tie with another one
   for ``least`` bytes only if its next 133 bytes hold a position where it does.
2. *Long ties.*  Where the sample finds 332 equal bytes, all suffixes that start
   in the first 133 of them tie.  Their rank is settled, and only the first
   chunk that has them sorts them any further, for others to be compared with.
3. *Suffixes.*  The remaining ones, mostly near the ends of repeats, are sorted.

Suffixes are sorted by fingerprints of their text, since only equality matters.
Documents are dealt into chunks and fingerprints into buckets, both of bounded
size.  Chunks send each bucket its fingerprints packed and in order, and get back
bits for them, so no text or position travels with them.  Texts are dealt out once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import table
from leadlens.llm.words import mix, numbered, text_bytes

#: A difference cover: each number below PERIOD is a difference of two of these, modulo PERIOD.
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])
PERIOD = 133

#: Bytes of text in a chunk and fingerprints in a bucket, on average.
CHUNK_BYTES = 4 << 20
BUCKET_CODES = 4 << 20

_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BYTES = numbered(256, seed=12)


def fingerprints(raw: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes that start at each of these ascending positions."""
    reach = _PIECE + length
    power = np.cumprod(np.r_[1, np.full(reach - 1, _BASE, np.uint64)], dtype=np.uint64)
    inverse = np.cumprod(np.r_[1, np.full(_PIECE - 1, pow(_BASE, -1, 1 << 64), np.uint64)], dtype=np.uint64)
    codes = np.empty(len(at), np.uint64)
    for low in range(0, len(raw), _PIECE):
        i, j = np.searchsorted(at, (low, low + _PIECE))
        if i < j:
            part = raw[low : low + reach]
            total = np.r_[np.uint64(0), np.cumsum(_BYTES[part] * power[: len(part)], dtype=np.uint64)]
            here = at[i:j] - low
            codes[i:j] = (total[here + length] - total[here]) * inverse[here]
    return mix(codes)


def cover_sample(cuts: np.ndarray, least: int) -> np.ndarray:
    """Sample positions in documents of ``least`` bytes or more; ``cuts`` are the documents' ends."""
    found = [np.zeros(0, np.int64)]
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        if stop - start >= least:
            place = (np.arange(0, stop - start, PERIOD)[:, None] + COVER).ravel()
            found.append(start + place[: np.searchsorted(place, stop - start - (least - PERIOD), side="left")])
    return np.concatenate(found)


def may_repeat(cuts: np.ndarray, sample: np.ndarray, least: int) -> np.ndarray:
    """Which suffixes have one of these sample positions among their next PERIOD bytes, and ``least`` bytes to go."""
    doc = np.searchsorted(cuts, sample, side="right")
    first = np.maximum(sample - PERIOD + 1, cuts[doc - 1])
    last = np.minimum(sample, cuts[doc] - least)
    return covered(first, last + 1, int(cuts[-1]))


def covered(first: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of these ranges."""
    step = np.bincount(first, minlength=size + 1) - np.bincount(np.maximum(stop, first), minlength=size + 1)
    return np.cumsum(step[:size], dtype=np.int32) > 0


class Keys:
    """Fingerprints as they are sent: distinct, in order, and cut into ``2 ** bits`` buckets.

    ``short`` ones keep 32 bits within a bucket.  That is enough for a sample that
    only says which suffixes to sort, as buckets do not grow with the corpus.
    """

    def __init__(self, codes: np.ndarray, bits: int, short: bool) -> None:
        self.width = 32 if short else 64 - bits
        self.codes = codes >> np.uint64(64 - bits - self.width)
        ordered = np.sort(self.codes)
        new = np.r_[True, ordered[1:] != ordered[:-1]] if len(ordered) else np.zeros(0, bool)
        self.distinct = ordered[new]
        self.twice = np.diff(np.r_[np.flatnonzero(new), len(ordered)]) > 1
        self.kind = np.uint32 if short else np.uint64
        self.cuts = np.searchsorted(self.distinct >> np.uint64(self.width), np.arange((1 << bits) + 1, dtype=np.uint64))

    def packed(self, chunk: int) -> pa.Table:
        """One row for each bucket that has some of them."""
        used = np.flatnonzero(np.diff(self.cuts))
        blobs = [self.distinct[self.cuts[b] : self.cuts[b + 1]].astype(self.kind).tobytes() for b in used]
        return pa.table({"bucket": pa.array(used, pa.int64()), "chunk": pa.array([chunk] * len(used), pa.int64()), "codes": pa.array(blobs, pa.binary())})

    def answered(self, answers: pa.Table, column: str) -> np.ndarray:
        """For each fingerprint, the bit of this column that its bucket sent."""
        found = np.zeros(len(self.distinct), bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers[column].to_pylist(), strict=True):
            low, high = self.cuts[bucket : bucket + 2]
            found[low:high] = np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low)
        return found

    def repeated(self, answers: pa.Table) -> np.ndarray:
        """Which of the fingerprints occur again, in this chunk or another one."""
        return _among(self.codes, self.distinct[self.twice | self.answered(answers, "known")])

    def sent_before(self, answers: pa.Table) -> np.ndarray:
        """Which of them a chunk with a lower number has too."""
        return _among(self.codes, self.distinct[self.answered(answers, "earlier")])


def _among(codes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(codes), bool)
    return ordered[np.minimum(np.searchsorted(ordered, codes), len(ordered) - 1)] == codes


def _shared(rows: pa.Table, step: int) -> pa.Table:
    """Sort one bucket; answer each chunk which of its fingerprints other chunks, and earlier ones, have too."""
    rows = rows.sort_by("chunk")
    sent = [np.frombuffer(codes.as_py(), np.uint32 if step == 1 else np.uint64) for codes in rows["codes"]]
    ordered = np.sort(np.concatenate(sent))
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    seen = np.zeros(len(shared), bool)
    known, earlier = [], []
    for codes in sent:
        again = _among(codes, shared)
        place = np.searchsorted(shared, codes[again])
        before = again.copy()
        before[again] = seen[place]
        seen[place] = True
        known.append(np.packbits(again).tobytes())
        earlier.append(np.packbits(before).tobytes())
    return pa.table({
        "chunk": rows["chunk"], "bucket": rows["bucket"], "step": pa.array([step] * len(sent), pa.int32()),
        "known": pa.array(known, pa.binary()), "earlier": pa.array(earlier, pa.binary()),
    })


def _sort_chunk(texts: pa.Table, answers: pa.Table | None, least: int, bits: int, step: int) -> tuple[Keys, np.ndarray, np.ndarray]:
    """Take one chunk to a step: its fingerprints, where they start, and what is known to repeat before it."""
    raw, cuts = text_bytes(texts["text"].combine_chunks())
    of_step = [answers.filter(pc.equal(answers["step"], n)) for n in range(1, step)] if answers is not None else []
    at = cover_sample(cuts, least)
    keys = Keys(fingerprints(raw, at, least - PERIOD + 1), bits, short=True)
    settled = np.zeros(len(raw), bool)
    if step > 1:
        sample = at[keys.repeated(of_step[0])]
        reach = least + PERIOD - 1
        at = sample[sample + reach <= cuts[np.searchsorted(cuts, sample, side="right")]]
        keys = Keys(fingerprints(raw, at, reach), bits, short=False)
    if step > 2:
        tied, left = at[keys.repeated(of_step[1])], at[keys.sent_before(of_step[1])]
        settled = covered(tied, tied + PERIOD, len(raw))
        at = np.flatnonzero(may_repeat(cuts, sample, least) & ~covered(left, left + PERIOD, len(raw)))
        keys = Keys(fingerprints(raw, at, least), bits, short=False)
    if step > 3:
        settled[at[keys.repeated(of_step[2])]] = True
    return keys, at, settled


def _cut(texts: pa.Table, answers: pa.Table, least: int, bits: int) -> pa.Table:
    raw, cuts = text_bytes(texts["text"].combine_chunks())
    start = np.flatnonzero(_sort_chunk(texts, answers, least, bits, step=4)[2])
    gone = covered(start, start + least, len(raw))
    spans, kept = [], []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        edge = np.flatnonzero(np.diff(np.r_[False, gone[low:high], False])).reshape(-1, 2)
        spans.append([{"start": a, "stop": b} for a, b in edge.tolist()])
        kept.append(raw[low:high][~gone[low:high]].tobytes())
    return pa.table({
        "id": texts["id"],
        "n_bytes": pa.array(np.diff(cuts), pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        "kept": pa.array(kept, pa.binary()),
    })


def remove_repeats(
    docs: DataFrame, least: int = 200, id_column: str = "doc_id", text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES, bucket_codes: int = BUCKET_CODES,
) -> DataFrame:
    """Cut out every byte of a passage of ``least`` bytes that also starts anywhere else.

    Passages may overlap, lie in one document, and are judged on the texts as
    they came: all occurrences go, the first included.  Returns the id,
    ``n_bytes``, the removed ``spans`` (``start``, ``stop`` in bytes) and the bytes
    ``kept``, which need not be whole characters.  A null text is empty; texts
    below ``least`` bytes are kept; repeated rows remove each other's text.
    ``least`` is at least 150.  Fingerprints have 64 bits, so among 100 million
    suffixes that may repeat, a chance match has a likelihood of 1 in 3,000.
    """
    if least < 150:
        raise ValueError("least must be at least 150")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // bucket_codes).bit_length())
    chunk = F.pmod(F.xxhash64("id", "text"), F.lit(size // chunk_bytes + 1))
    texts = docs.withColumn("chunk", chunk).groupBy("chunk")
    sent = "bucket long, chunk long, codes binary"
    answered = "chunk long, bucket long, step int, known binary, earlier binary"

    def asked(texts: pa.Table, answers: pa.Table | None, step: int) -> pa.Table:
        return _sort_chunk(texts, answers, least, bits, step)[0].packed(texts["chunk"][0].as_py())

    sample = texts.applyInArrow(lambda t: asked(t, None, 1), sent).groupBy("bucket").applyInArrow(lambda r: _shared(r, 1), answered)
    long = texts.cogroup(sample.groupBy("chunk")).applyInArrow(lambda t, a: asked(t, a, 2), sent)
    ties = sample.union(long.groupBy("bucket").applyInArrow(lambda r: _shared(r, 2), answered))
    rest = texts.cogroup(ties.groupBy("chunk")).applyInArrow(lambda t, a: asked(t, a, 3), sent)
    every = ties.union(rest.groupBy("bucket").applyInArrow(lambda r: _shared(r, 3), answered))
    kind = docs.schema["id"].dataType.simpleString()
    found = texts.cogroup(every.groupBy("chunk")).applyInArrow(
        lambda t, a: _cut(t, a, least, bits), f"id {kind}, n_bytes long, spans array<struct<start long, stop long>>, kept binary"
    )
    return found.withColumnRenamed("id", id_column)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats in passages of 200 bytes, and a digest of what is left."""
    found = remove_repeats(table(spark, folder, "documents", "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
