"""Running totals, following rows, rates and silhouettes against plain Python on small rows."""

import random

import pytest
from pyspark.sql import functions as F
from leadlens.operators.clustering import silhouette
from leadlens.operators.importance import repeated
from leadlens.operators.order import running_totals, with_next
from leadlens.operators.profiles import conversion_cube
from leadlens.operators.purchases import next_purchases, set_scores, top_offers


def test_following_rows_across_ranges(spark):
    rows = sorted({(random.Random(i).randrange(9), i % 37) for i in range(500)})
    table = spark.createDataFrame([(None, 5), *rows], "a int, b int").repartition(7)
    for around, end in ((False, None), (True, (None, 5))):
        found = {(r["a"], r["b"]): r["next"] and tuple(r["next"]) for r in with_next(table, around).collect()}
        assert found == dict(zip([(None, 5), *rows], [*rows, end], strict=True))


def test_running_totals_across_ranges(spark):
    rows = [(i % 2, i, i * i) for i in range(400)]
    table = spark.createDataFrame(rows, "g int, x int, n long").repartition(5)
    for g, x, _, upto, whole in running_totals(table, "g", [F.desc("x")], ["n"]).collect():
        assert upto == sum(n for h, y, n in rows if h == g and y >= x) and whole == sum(n for h, _, n in rows if h == g)


def test_repeated_rows_are_numbered(spark):
    table = spark.createDataFrame([("a", 1), ("b", 70000), ("c", 65536)], "x string, weight long")
    found = repeated(table).groupBy("x").agg(F.count_distinct("copy"), F.min("copy"), F.max("copy"), F.count("*")).collect()
    assert {tuple(r) for r in found} == {("a", 1, 0, 0, 1), ("b", 70000, 0, 69999, 70000), ("c", 65536, 0, 65535, 65536)}


def pooled(points):
    """Isotonic rates by pooling neighbours, with exact fractions."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        own = [b for s, b in points if s == score]
        blocks.append([score, score, len(own), sum(own)])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0], last[1], blocks[-1][2] + last[2], blocks[-1][3] + last[3]]
    return [tuple(b) for b in blocks]


def test_silhouette_over_all_pairs(spark):
    rng = random.Random(1)
    centres = [[0.0, 0.0], [1000.0, 0.0], [0.0, 50.0], [9e9, 9e9]]
    rows = [([x + rng.gauss(0, 20), y + rng.gauss(0, 20)], rng.randint(1, 3)) for x, y in centres[:3] for _ in range(15)]
    rows.append(([8e9, 9e9], 1))  # alone at its centre

    def far(p, q):
        return sum((a - b) ** 2 for a, b in zip(p, q, strict=True))

    every = [(p, min(range(4), key=lambda c: far(p, centres[c]))) for p, n in rows for _ in range(n)]
    total = 0.0
    for i, (p, c) in enumerate(every):
        mean = {d: [far(p, q) for j, (q, e) in enumerate(every) if e == d and j != i] for d in range(4)}
        if mean[c]:
            a, b = sum(mean[c]) / len(mean[c]), min(sum(m) / len(m) for d, m in mean.items() if d != c and m)
            total += (b - a) / max(a, b) if max(a, b) else 0.0
    table = spark.createDataFrame(rows, "features array<double>, weight long")
    assert silhouette(table, centres) == pytest.approx(total / len(every), rel=1e-9)
    assert silhouette(table, centres[:1]) == 0.0 == silhouette(table.limit(0), centres)


def test_customers_count_once_in_every_subtotal(spark):
    rows = [("1", "a", None), ("1", "b", None), ("1", "b", None), ("2", "a", "x"), (None, "a", "x")]
    found = conversion_cube(spark.createDataFrame(rows, "customer_id string, p string, q string"), spark.createDataFrame([("1",), ("9",)], "customer_id string"), ("p", "q"))
    assert {tuple(r)[:4] for r in found.collect()} == {
        ("a", None, 1, 1), ("b", None, 1, 1), ("a", "x", 1, 0), ("a", "all", 2, 1), ("b", "all", 1, 1),
        ("all", None, 1, 1), ("all", "x", 1, 0), ("all", "all", 2, 1),
    }


def test_next_purchases_of_a_customer_with_very_many(spark):
    colours = ["red", None, "blue"]
    rows = [("7", i, "m", colours[i % 3]) for i in range(600)] + [("8", 5, "m", "red"), ("8", 5, "m", "red"), ("8", 6, "m", None), (None, 1, "m", "red"), ("8", None, "m", "red")]
    found = next_purchases(spark.createDataFrame(rows, "customer_id string, number long, model string, colour string").repartition(9))
    assert {tuple(r) for r in found.collect()} == {
        ("m", "red", "m", None, 201, 2, 1.0), ("m", None, "m", "blue", 200, 1, 1.0), ("m", "blue", "m", "red", 199, 1, 1.0),
    }


def test_offers_leave_out_what_a_lead_owns(spark):
    counts = [(c, (f"i{i:02}", None), 50 - i // 2 - c) for c in (0, 1) for i in range(30)]
    item = "struct<model:string,colour:string>"
    bought = [("b", (f"i{i:02}", None)) for i in range(0, 25)] * 2 + [("z", ("i00", None)), (None, ("i01", None))]
    leads = [("a", 0), ("a", 0), ("b", 0), ("b", 1), (None, 0), ("c", 5)]
    found = top_offers(
        spark.createDataFrame(leads, "customer_id string, lead_cluster int"),
        spark.createDataFrame(counts, f"lead_cluster int, item {item}, buyers long"), spark.createDataFrame(bought, f"customer_id string, item {item}"),
    ).orderBy("customer_id", "position").collect()
    assert [(r["customer_id"], r["position"], r["item"]["model"], r["buyers"]) for r in found] == [
        *[("a", i + 1, f"i{i:02}", 50 - i // 2) for i in range(10)],
        *[("b", i - 24, f"i{i:02}", 2 * (50 - i // 2) - 1) for i in range(25, 30)],
    ]


def test_items_are_not_dealt_by_segment(spark):
    sets = spark.createDataFrame([("a", [0, 1]), ("b", [0]), ("c", [0, 1])], "customer_id string, segments array<int>")
    counts = spark.createDataFrame([(0, "x", 5), (1, "x", 2), (1, "y", 1)], "lead_cluster int, item string, buyers long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scores = set_scores(sets, counts)
        assert "SortMergeJoin" not in scores._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, scores.collect())) == [([0], "x", 5), ([0, 1], "x", 7), ([0, 1], "y", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_offers_of_a_lead_who_owns_very_many_items(spark):
    counts = [(0, f"i{i:03}", 900 - i) for i in range(300)]
    bought = [("a", f"i{i:03}") for i in range(250)] + [("b", "i003")]
    found = top_offers(
        spark.createDataFrame([("a", 0), ("b", 0)], "customer_id string, lead_cluster int"),
        spark.createDataFrame(counts, "lead_cluster int, item string, buyers long"), spark.createDataFrame(bought, "customer_id string, item string"),
    ).orderBy("customer_id", "position").collect()
    assert [r["item"] for r in found] == [f"i{i:03}" for i in (*range(250, 260), 0, 1, 2, *range(4, 11))]
