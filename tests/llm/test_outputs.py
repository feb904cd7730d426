"""Mixing, neighbour search, archives and token files."""

import gzip
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm.mixing import fill_targets, mix_sources
from leadlens.llm.neighbours import nearest
from leadlens.llm.token_files import WordEncoder, pack, token_digests, unpack, write_tokens
from leadlens.llm.web_archive import convert_archives, parse_arc, read_archives, timestamp
from leadlens.session import run_folder


def test_targets_stop_at_twice_the_size():
    assert fill_targets([100, 100, 100], [5, 2, 1], 450) == [200, pytest.approx(166.67, abs=0.01), pytest.approx(83.33, abs=0.01)]
    assert fill_targets([10, 0, 1000], [5, 2, 1], 1515) == [20, 0, 1495]
    assert fill_targets([], [], 0) == []


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", "w " * (1 + i * 37 % 400)) for i in range(3000)]
    rows += [(5000, None, "a b c"), (5001, "hot", None), (5002, "none", " \n"), (5003, "hot", "z " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("k", F.lit("x"))
    found = mix_sources(docs).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    total = found.groupby(["source_size", "target"])["taken"].sum()
    for (size, target), taken in total.items():
        assert taken == pytest.approx(target, rel=0.02, abs=2) and target <= 2 * size
    again = mix_sources(docs.repartition(5)).toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == found.sort_values("doc_id")["taken"].tolist()
    assert mix_sources(docs.limit(0)).count() == 0


def test_neighbours_against_all_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0, 2.0]), (1100, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = nearest(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    assert set(found["query_id"]) == set(range(0, 600, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(600), -score))[:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and (own["score"].to_numpy() == score[own["vec_id"]]).all()
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 10 * 30
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up archive file."""
    block = f"{version} 0 Test\nURL ...\n".encode()
    data = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(block), block)
    more = " 200 - - 0 t.arc" if version == 2 else ""
    for url, content in records:
        data += f"{url} 192.0.2.7 20010203 text/html{more} {len(content)}\n".encode() + content + b"\n"
    return data


def test_archives_round_trip(spark):
    page = b"HTTP/1.0 200 OK\r\nX: %d\r\n\r\n"
    big = b"\r\n\r\nWARC/1.1\r\n\xff\x00" + b"long" * 500
    files = [
        arc(1, [("http://a/ b", page % 1 + big), ("http://b/", page % 2 + b"short"), ("dns:x", b"no header")]),
        gzip.compress(arc(2, [("http://c/", page % 3 + big), ("http://d/", page % 4 + b"short"), ("http://e/", page % 5)])),
        b"",
        None,
    ]
    folder = run_folder(spark, "test-archives") + "/warc"
    order = F.regexp_extract(F.decode("http", "ISO-8859-1"), r"X: (\d+)", 1)
    convert_archives(spark.createDataFrame([(f,) for f in files], "content binary"), folder, order=order)
    found = {bytes(r["http"])[20:21]: r for r in read_archives(spark, folder, payloads=True).collect()}
    assert len(found) == 6
    kinds = {k: r["record_type"] for k, r in found.items()}
    assert kinds == {b"1": "revisit", b"3": "response", b"2": "response", b"4": "response", b"5": "response", b"": "resource"}
    assert found[b"1"]["refers_to"] == found[b"3"]["record_id"]
    assert bytes(found[b"3"]["payload"]) == big and found[b"3"]["digest"] == found[b"1"]["digest"] == hashlib.sha1(big).hexdigest()
    assert bytes(found[b""]["payload"]) == b"no header" and found[b"5"]["length"] == 0


def test_repeated_captures_and_very_frequent_payloads(spark):
    file = arc(1, [("http://a/", b"HTTP/1.0 200 OK\r\n\r\n" + b"x" * 2000)])
    other = arc(1, [("http://b/", b"HTTP/1.0 200 OK\r\n\r\n" + b"y" * 2000)])
    folder = run_folder(spark, "test-archives") + "/warc"
    convert_archives(spark.createDataFrame([(file,)] * 300 + [(other,)], "content binary"), folder)
    found = read_archives(spark, folder).collect()
    assert len({r["record_id"] for r in found}) == 301
    responses = {r["record_id"]: r["digest"] for r in found if r["record_type"] == "response"}
    assert len(responses) == 2
    assert all(responses[r["refers_to"]] == r["digest"] for r in found if r["record_type"] == "revisit")


def test_arc_lines():
    assert [h["url"] for h, _ in parse_arc(arc(1, [("http://a/ b c", b"x\ny")]) + b"broken line\nrest")] == ["http://a/ b c"]
    assert timestamp("20010203") == "2001-02-03T00:00:00Z" and timestamp("") == "1970-01-01T00:00:00Z"


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packed_ids_are_found_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101).astype("<u4")
    data = pack(ids, bits)
    assert len(data) == -(-101 * bits // 8)
    for start, stop in ((0, 101), (0, 0), (5, 6), (8, 16), (13, 99), (100, 101)):
        assert (unpack(data, bits, start, stop) == ids[start:stop]).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_words_with_marks_are_encoded_from_their_parts():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["it's, they're. 'T'. don't'", "É, e\u0301, x\u0338. a\u00b2,", "1,000. ab.,;:! <|endoftext|>, a<|endoftext|>", "Σ. ΑΣ, ª,"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == [i for word in text.split() for i in encoder.tokenizer.encode(word, add_special_tokens=False).ids]
    list(encoder.encode(["garden"]))
    before = set(encoder)
    list(encoder.encode(["garden, garden. garden!"]))
    assert set(encoder) - before == {"garden,", "garden.", "garden!"} | ({"!"} - before)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_files_equal_plain_encoding(spark, prose):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a TEST, isn't it?", None, "", " \n\t x\u00a0y\u2003z  ", "e\u0301 É <|endoftext|>a", "日本語 12345 🙂", prose(1, 30_000), "It's"]
    docs = spark.createDataFrame([(90 - i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("part", F.lit(1))
    files = write_tokens(docs, path, 1, run_folder(spark, "test-tokens"), file_documents=2)
    plain, at, wanted, whole = Tokenizer.from_file(path), 0, [], []
    for i, text in sorted((90 - i, t) for i, t in enumerate(texts)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        whole.append(ids)
        at += len(ids)
    assert sorted(tuple(r) for r in token_digests(files, spark).collect()) == wanted
    assert (files.read(spark, 3, at - 2) == np.concatenate(whole)[3 : at - 2]).all()
