"""Benchmark decontamination by greedy string tiling.

A training document leaks a benchmark item when it holds most of the item's
words in runs, in whatever order the runs stand.  Documents and items meet over
shared seeds (hashes of ``shortest`` consecutive words).  Each such pair is
tiled: the longest common run of words not yet used is found with running
Karp-Rabin hashes and marked in both texts, again and again, until no run of
``shortest`` words is left.  The share of the item's words under tiles is its
coverage, which a reordered passage keeps.  An item of fewer than ``shortest``
words is one seed, and leaks where a document holds it whole.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import saved, table
from leadlens.llm.words import PLAIN, gram_codes, slices, word_codes

#: Bytes of item text that one pass over the documents carries to its tasks.
PASS_BYTES = 64 << 20

#: Characters that are words of their own, as their scripts set no spaces, or signs beyond ASCII that part words.
_APART = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Javanese}\p{Balinese}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}])|[^\x00-\x7F\p{L}\p{M}\p{N}]"
)

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)

RESULT = (
    "doc_id long, item_id long, item_words long, matched_words long, coverage double,"
    " tiles array<struct<item_start: long, text_start: long, words: long>>"
)


def _run_hashes(words: np.ndarray, at: np.ndarray, free: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hashes of all runs of ``n`` free, adjacent words, and where they start."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ones = np.ones(len(words), np.uint64)
    ones[0] = 1
    up, down = ones * np.uint64(_BASE), ones * np.uint64(_BACK)
    up[0] = down[0] = 1
    total = np.r_[np.uint64(0), np.cumsum(words * np.cumprod(up))]
    used = np.r_[0, np.cumsum(~free)]
    start = np.flatnonzero((used[n:] == used[:-n]) & (at[n - 1 :] - at[: len(at) - n + 1] == n - 1))
    return (total[start + n] - total[start]) * np.cumprod(down)[start], start


def tile(item: np.ndarray, text: np.ndarray, at: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Tiles (place in the item, place in the text, words), longest first.

    ``text`` holds the words of the text at places ``at``; runs do not cross gaps.
    """
    own = np.arange(len(item))
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles = []
    top = min(len(item), len(text))

    def common(n: int) -> tuple[np.ndarray, np.ndarray]:
        a, i = _run_hashes(item, own, free_item, n)
        b, j = _run_hashes(text, at, free_text, n)
        _, x, y = np.intersect1d(a, b, return_indices=True)
        return i[x], j[y]

    while top >= shortest:
        low, high, found = shortest - 1, top, None
        while low < high:  # the longest run: where one of n words is shared, so is one of n - 1
            n = (low + high + 1) // 2
            pairs = common(n)
            if len(pairs[0]):
                low, found = n, pairs
            else:
                high = n - 1
        if found is None:
            break
        top = low
        for i, j in sorted(zip(*found, strict=True)):
            if free_item[i : i + top].all() and free_text[j : j + top].all():
                free_item[i : i + top] = free_text[j : j + top] = False
                tiles.append((int(i), int(at[j]), top))
    return tiles


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, and the index of its first one."""
    return word_codes(pc.replace_substring_regex(pc.utf8_lower(texts), _APART, r" \1 "), PLAIN)


class Items:
    """Benchmark items with their seeds, sorted for lookup, by the number of words in a seed."""

    def __init__(self, ids: list[int], texts: list[str], shortest: int) -> None:
        codes, bounds = _words(pa.array(texts, pa.string()))
        self.words = [codes[a:b] for a, b in itertools.pairwise(bounds)]
        self.ids = ids
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        run = np.minimum(np.diff(bounds), shortest)
        for n in np.unique(run[run > 0]).tolist():
            seeds, first = gram_codes(codes, bounds, n)
            owner = np.repeat(np.arange(len(ids)), np.diff(first))
            own = run[owner] == n
            pairs = np.unique(np.stack([seeds[own], owner[own].astype(np.uint64)]), axis=1)
            self.seeds[n] = pairs[0], pairs[1].astype(np.int64)


def _leaks(batches: Iterator[pa.RecordBatch], items: Items, coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows = batch["id"].to_pylist(), []
        for row, part in slices(batch["text"]):
            codes, bounds = _words(part)
            for run, (known, owner) in items.seeds.items():
                seeds, first = gram_codes(codes, bounds, run)
                low = np.searchsorted(known, seeds)
                hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == seeds)
                if not len(hits):
                    continue
                many = np.searchsorted(known, seeds[hits], side="right") - low[hits]
                item = owner[np.repeat(low[hits] - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())]
                place = np.repeat(hits, many)
                doc = np.searchsorted(first, place, side="right") - 1
                order = np.lexsort((place, item, doc))
                doc, item, place = doc[order], item[order], place[order]
                cut = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (np.diff(item) != 0), True])
                for a, b in itertools.pairwise(cut):
                    d, words = int(doc[a]), items.words[item[a]]
                    start = place[a:b] - first[d]
                    at = np.unique(start[:, None] + np.arange(run))
                    if bounds[d] + at[-1] >= bounds[d + 1] or len(at) < coverage * len(words):
                        continue
                    tiles = tile(words, codes[bounds[d] + at], at, run)
                    matched = sum(n for _, _, n in tiles)
                    if matched >= coverage * len(words):
                        rows.append((ids[row + d], items.ids[item[a]], len(words), matched, matched / len(words), tiles))
        if rows:
            tiles = [[dict(zip(("item_start", "text_start", "words"), t, strict=True)) for t in r[5]] for r in rows]
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_start", "text_start", "words")]))
            columns = [pa.array(c) for c in list(zip(*rows, strict=True))[:5]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(tiles, kind)], [c.split()[0] for c in RESULT.split(", ")[:6]])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.5) -> DataFrame:
    """One row for each document and benchmark item that it leaks, with coverage and tiles.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of letters and digits
    in lower case, so changed punctuation and case do not hide a leak; in scripts
    without spaces, such as Chinese or Thai, each character is a word.  Items of
    fewer than ``shortest`` words match where they stand whole; texts without
    words never match.  Items with equal texts are each reported.  Items travel to the tasks in passes of
    about ``PASS_BYTES`` of text.  If there are several, the leaks of each are
    saved before the next is read, so only one is held in memory at a time.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    def leaks_of(n: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect() if size else []
        known = Items([r[0] for r in own], [r[1] for r in own], shortest)
        leaks = rows.mapInArrow(partial(_leaks, items=known, coverage=coverage), RESULT)
        return saved(leaks, "leaks") if passes > 1 else leaks

    return reduce(DataFrame.union, map(leaks_of, range(passes)))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that the documents leak: half of an item's words or more, in runs of five."""
    return benchmark_leaks(table(spark, folder, "documents", "doc_id", "text"), table(spark, folder, "benchmark"))
