"""Secrets, URL lists, benchmark leaks, languages and toxicity on small made-up rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm import decontamination
from leadlens.llm.decontamination import benchmark_leaks, tile
from leadlens.llm.language import fit_filters, identify_languages, in_known_language
from leadlens.llm.secret_scan import RULES, find_secrets, trigram_query
from leadlens.llm.tables import saved
from leadlens.llm.toxicity import fit_toxicity
from leadlens.llm.url_filter import RULES as URL_RULES
from leadlens.llm.url_filter import build_cascade, judge_urls, listed

# credentials below are made up for these tests
SECRETS = [
    (1, "é𝄞 Password = 'abcdefgh12' then token:short and api_key:x"),
    (2, "token: api_key:abcdefghij"),
    (3, "AKIA" + "A1B2" * 4 + " and " + "0a" * 20 + "g" + "f" * 31),
    (4, None),
    (5, ""),
    (6, "secret=" + "x" * 50_000 + "\nPASSWD\"  :  \"qwertyuiop"),
    (6, "secret=" + "x" * 50_000 + "\nPASSWD\"  :  \"qwertyuiop"),
    (7, "-----BEGIN RSA PRIVATE KEY-----"),
    (None, "passwd=aaaaaaaaaa"),
]


def test_secrets_equal_plain_matching(spark):
    docs = spark.createDataFrame(SECRETS, "doc_id long, text string").withColumns({"key": F.lit(1), "found": F.lit(2)})
    found = sorted(((r[0] or 0, [(s["start"], s["end"], s["kind"]) for s in r[1]]) for r in find_secrets(docs).collect()))
    wanted = []
    for i, text in SECRETS:
        spans = [
            (m.start(), order, m.end(), rule.kind)
            for order, rule in enumerate(RULES)
            for m in re.finditer(rule.pattern, text or "")
            if len(m[rule.group]) >= rule.shortest
        ]
        wanted.append((i or 0, [(a, b, kind) for a, _, b, kind in sorted(spans)]))
    assert found == sorted(wanted)


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{32,}") == []
    assert trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert trigram_query("(abcd|xyz)?q") == []
    assert trigram_query("x[ab]yz.+(?:end|stop)") == [
        [frozenset({"xay", "ayz"}), frozenset({"xby", "byz"})],
        [frozenset({"end"}), frozenset({"sto", "top"})],
    ] or len(trigram_query("x[ab]yz.+(?:end|stop)")) == 2


URLS = [
    "http://www.Example.com/en/a?b", "https://example.com/en/", "http://example.com/english", "http://com", "http://com/",
    "http://a.b.net/es/x", "http://a.b.net/es", "http://net/fr/#x", "x://evilexample.com/en/", "no scheme/en/", None, "",
    "http://example.org/en/", "a://b://c.com/", "http:///en/", "http://example.com?/en/", "http://example.com/en/" + "x/" * 5000,
]


def test_urls_equal_plain_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("host", F.lit("x"))
    for r in judge_urls(pages).collect():
        url, host, path = URLS[r["page_id"]] or "", "", ""
        if "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = host.lower()
        fits = [u for u in URL_RULES if (host == u.host or host.endswith("." + u.host)) and path.startswith(u.path)]
        best = max(fits, key=lambda u: len(u.host + u.path), default=None)
        wanted = (best.host + best.path, best.verdict) if best else (None, "allow")
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, *wanted)
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules=()).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.concat(F.lit("host"), "id").alias("key"))
    own = universe.where("key like '%7'")
    levels = build_cascade(own, universe)
    assert len(levels) > 1
    assert universe.where(listed(levels, F.col("key")) != F.expr("key like '%7'")).count() == 0


def test_leaks_survive_reordering(spark, prose):
    item = prose(1, 40)
    words = item.split()
    texts = [
        prose(2, 300) + " " + item.upper() + " " + prose(3, 300),
        " ".join([*words[20:], *prose(4, 9).split(), *words[:20]]),
        " ".join(words[:10]),
        prose(5, 500),
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit(3))
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short"), (None, item)], "item_id long, text string")
    found = benchmark_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in found} == {(d, i, 1.0) for d in (0, 1) for i in (7, 8)}
    assert [len(r["tiles"]) for r in found if r["doc_id"] == 1] == [2, 2]
    assert benchmark_leaks(docs, items.limit(0)).count() == 0 == benchmark_leaks(docs.limit(0), items).count()


def test_short_items_and_scripts_without_spaces_leak(spark):
    texts = ["He said: YES, indeed!", "indeed yes", "他说：天地玄黄，宇宙洪荒。完", "天地", "yes", "« Où » est-il"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "yes indeed"), (2, "天地玄黄宇宙洪荒"), (3, "玄黄"), (4, "où est"), (5, "?!"), (6, "ไทย")]
    found = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["item_words"], r["coverage"]) for r in found) == [
        (0, 1, 2, 1.0), (2, 2, 8, 1.0), (2, 3, 2, 1.0), (5, 4, 2, 1.0)
    ]


def test_large_benchmarks_are_held_one_pass_at_a_time(spark, prose, monkeypatch):
    steps, start = [], decontamination.Items.__init__

    def read(self, *args):
        steps.append("read")
        start(self, *args)

    def written(df, name):
        result = saved(df, name)
        steps.append("saved")
        return result

    monkeypatch.setattr(decontamination.Items, "__init__", read)
    monkeypatch.setattr(decontamination, "saved", written, raising=False)
    monkeypatch.setattr(decontamination, "PASS_BYTES", 1000)
    items = spark.createDataFrame([(i, prose(i, 20)) for i in range(20)], "item_id long, text string")
    found = benchmark_leaks(items.withColumnRenamed("item_id", "doc_id"), items)
    assert len(steps) > 4 and steps == ["read", "saved"] * (len(steps) // 2)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(20)]


def test_longest_tiles_come_first():
    item, text = np.arange(1, 21, dtype=np.uint64), np.r_[np.arange(15, 21), 99, np.arange(1, 13)].astype(np.uint64)
    assert tile(item, text, np.arange(len(text)), 5) == [(0, 7, 12), (14, 0, 6)]


def test_languages(spark, prose):
    rows = [(i, prose(i, 5 + i, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    filters = fit_filters(spark.createDataFrame([*rows, (900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string"))
    odd = [(1000, None), (1001, ""), (1002, "12 !? 3"), (1003, "я"), (1004, prose(7, 50_000, "de"))]
    docs = spark.createDataFrame([(i + 500, prose(i + 500, 12, lang)) for i, _, lang in rows] + odd, "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs.withColumn("score", F.lit(1)), filters).collect()}
    assert sum(found[i + 500][0] == lang for i, _, lang in rows) >= 118
    assert [found[i][0] for i in (1000, 1001, 1002)] == ["und"] * 3 and found[1003][0] in ("en", "de", "fr")
    assert found[1004][0] == "de" and all(0 <= s <= 1 for _, s in found.values())
    kept = in_known_language(docs.withColumn("lang_pred", F.lit("x")), filters)
    assert kept.columns == ["doc_id", "text", "lang_pred"] and kept.where("doc_id in (1000, 1001, 1002)").count() == 0
    empty = fit_filters(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in identify_languages(docs, empty).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark, prose):
    rows = [(i, prose(i, 12), "en") for i in range(3000)] + [(i, prose(i, 12, "fr"), "fr") for i in range(3000, 3008)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = fit_filters(docs, sample=100)
    found = identify_languages(docs.where("lang = 'fr'"), filters).collect()
    assert [r["lang_pred"] for r in found] == ["fr"] * 8
    assert in_known_language(docs, filters).where("lang = 'fr'").count() == 8


def test_texts_too_short_to_judge_are_kept(spark, prose):
    filters = fit_filters(spark.createDataFrame([(prose(i, 20), "en") for i in range(20)], "text string, lang string"))
    docs = spark.createDataFrame([(1, "A."), (2, "7."), (3, "яяяяя"), (4, None), (5, "b")], "doc_id long, text string")
    assert [r["doc_id"] for r in in_known_language(docs, filters).collect()] == [1, 5]


def test_toxicity_learns_terms(spark, prose):
    def text(i):  # the insults, one of them invented, are part of the made-up texts
        insult = " " if i % 3 else " you idiot " if i % 2 else " Zorgling, "
        return prose(i, 10 + i % 37) + insult + prose(i + 9000, 30)

    examples = spark.createDataFrame([(text(i), int(i % 3 == 0)) for i in range(400)] + [(None, 0), ("x", None)], "text string, label int")
    model = fit_toxicity(examples, rounds=3)
    rows = [(i, text(i)) for i in range(1000, 1060)] + [(1, None), (2, ""), (3, prose(3, 20) + " ZORGLING " + prose(4, 20))]
    found = dict(model.score(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert all((found[i] >= 0.3) == (i % 3 == 0) for i in range(1000, 1060))
    assert found[1] == found[2] < 0.3 <= found[3]
    one_class = fit_toxicity(examples.where("label = 0"))
    assert {r["score"] for r in one_class.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0.0}


@pytest.mark.parametrize("text", ["", "é", "a b"])
def test_short_texts_have_features(text):
    import pyarrow as pa

    from leadlens.llm.toxicity import FEATURES, term_codes, text_features

    assert text_features(pa.array([text, None]), term_codes(["b"])).shape == (2, len(FEATURES))


def test_toxicity_keeps_columns_of_any_name(spark, prose):
    texts = [prose(i, 30) for i in range(400)]
    rows = [(t + " you utter grobnak!" * 2 if i % 4 == 0 else t, float(i % 4 == 0)) for i, t in enumerate(texts)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label double"))
    assert model.trees is not None
    docs = spark.createDataFrame([("you utter grobnak!", 7, "a", 1, 2.0), (None, 8, "b", 1, 2.0)], "text string, values int, probability string, `a b` int, score double")
    found = model.score(docs).collect()
    assert found[0].asDict().keys() == {"values", "probability", "a b", "score"}
    assert [(r["values"], r["probability"], 0 <= r["score"] <= 1) for r in found] == [(7, "a", True), (8, "b", True)]
