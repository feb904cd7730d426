"""Removal of repeated passages against a search of every position."""

import random

import pytest

from leadlens.llm import repeated_text
from leadlens.llm.repeated_text import COVER, PERIOD, remove_repeats


def search_everything(texts: list[bytes], least: int) -> list[bytes]:
    seen: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - least + 1):
            part = text[i : i + least]
            seen[part] = seen.get(part, 0) + 1
    kept = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if seen[text[i : i + least]] > 1:
                gone[i : i + least] = b"\1" * least
        kept.append(bytes(c for c, g in zip(text, gone) if not g))
    return kept


def test_cover_holds_every_difference():
    assert {int(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("chunk_bytes, bucket_codes, least", [(1 << 20, 1 << 20, 200), (700, 100, 200), (700, 100, 150)])
def test_equals_a_search_of_every_position(spark, prose, chunk_bytes, bucket_codes, least):
    rng = random.Random(5)
    shared = [prose(i, 60, "fr") for i in range(4)]
    texts = [prose(i, rng.randint(1, 80)) for i in range(30)]
    for i in range(24):  # passages of about the least length, at any offset
        at, passage = rng.randrange(len(texts[i])), shared[i % 4]
        low = rng.randrange(60)
        texts[i] = texts[i][:at] + passage[low : low + rng.randint(least - 40, least + 90)] + texts[i][at:]
    texts += [texts[0], texts[0] + "é", "ab" * 300, "é" * 99, "é" * 100, "é" * 101, "", None, "x" * (least - 1), "x" * (least - 1)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in remove_repeats(rows, least, chunk_bytes=chunk_bytes, bucket_codes=bucket_codes).collect()}
    raw = [(t or "").encode() for t in texts]
    wanted = search_everything(raw, least)
    assert len(found) == len(texts) and sum(map(len, wanted)) < sum(map(len, raw))
    for i, text in enumerate(raw):
        spans = [(s["start"], s["stop"]) for s in found[i]["spans"]]
        assert bytes(found[i]["kept"]) == wanted[i] and found[i]["n_bytes"] == len(text)
        assert sum(b - a for a, b in spans) == len(text) - len(wanted[i])
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_long_texts_repeated_rows_and_extra_columns(spark, prose):
    long = prose(1, 40_000)
    assert len(long) > 2 * repeated_text._PIECE
    copied = long[100_000:100_300]
    rows = spark.createDataFrame([(1, long, 7), (2, copied, 7), (3, "short", 7), (3, "short", 7)], "doc_id long, text string, chunk int")
    found = sorted((r["doc_id"], [tuple(s) for s in r["spans"]]) for r in remove_repeats(rows).collect())
    assert found == [(1, [(100_000, 100_300)]), (2, [(0, 300)]), (3, []), (3, [])]
    assert remove_repeats(rows.limit(0)).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(rows, 100)
