"""Labelling rules on small tables built here, and the salted join against a plain join."""

from pyspark.sql import functions as F

from leadlens.operators import labeling
from leadlens.operators.sampling import split
from leadlens.specs import LEADS, SALES


def leads(spark, ids):
    rows = [tuple([i] + ["1"] * (len(LEADS.columns) - 1)) for i in ids]
    return labeling.clean_leads(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LEADS.columns)))


def sales(spark, ids):
    rows = [(i, str(n), "sports", "red", "1", "2.0", "3", "4") for n, i in enumerate(ids)]
    return labeling.clean_sales(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES.columns)))


def test_labels_repeat_positives_and_dedupe_negatives(spark):
    lead_df = leads(spark, ["a", "b", "c", "c", None])
    sale_df = sales(spark, ["a", "a", "z", None])
    got = sorted((r["customer_id"] or "", r["label"]) for r in labeling.labeled(lead_df, sale_df).collect())
    assert got == [("", 0.0), ("a", 1.0), ("a", 1.0), ("b", 0.0), ("c", 0.0)]
    weighted = labeling.labeled_weighted(lead_df, sale_df).collect()
    assert sum(r["weight"] for r in weighted) == 5


def test_na_ids_match_each_other(spark):
    lead_df = leads(spark, ["NA", " 1"])
    sale_df = sales(spark, ["NA", "1"])
    got = labeling.lead_sales_join(lead_df, sale_df).collect()
    assert [r["customer_id"] for r in got] == ["0"]


def test_salted_join_equals_plain_join(spark):
    lead_df = leads(spark, ["hot", "x", "y"])
    sale_df = sales(spark, ["hot"] * 500 + ["x"] * 3 + ["q"])
    salted = labeling.lead_sales_join(lead_df, sale_df, min_rows=50, rows_per_salt=20)
    plain = lead_df.join(sale_df, "customer_id").select(salted.columns)
    assert salted.count() == 503
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_unconverted_equals_subtract(spark):
    lead_df = leads(spark, ["a", "b", "b", None, "d"])
    sale_df = sales(spark, ["a", "d"])
    conv = labeling.converted(labeling.lead_sales_join(lead_df, sale_df))
    expected = lead_df.subtract(conv)
    got = labeling.unconverted(lead_df, sale_df)
    assert sorted(got.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_customers_are_not_broadcast(spark):
    weighted = labeling.labeled_weighted(leads(spark, ["a", "b", None]), sales(spark, ["a", "a", "z", None]))
    assert len(weighted.collect()) == 3
    assert "Broadcast" not in weighted._jdf.queryExecution().executedPlan().toString()


def test_labels_come_from_one_join_with_equal_rows_folded(spark):
    weighted = labeling.labeled_weighted(leads(spark, ["a", "a", "b", "b", None, None]), sales(spark, ["a", "a", "z", None]))
    assert sorted((r["customer_id"] or "", r["label"], r["weight"]) for r in weighted.collect()) == [("", 0.0, 1), ("a", 1.0, 4), ("b", 0.0, 1)]
    assert weighted._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_conversion_counts(spark):
    lead_df = leads(spark, ["a", "b", "c", "c", None])
    sale_df = sales(spark, ["a", "a", "z", None])
    r = labeling.conversion_counts(lead_df, sale_df).first()
    assert (r["converted_rows"], r["unconverted_rows"], r["old_lead_rows"]) == (2, 3, 5)


def test_split_is_stable_and_keeps_ids_together(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    one = {r["k"]: r["is_train"] for r in split(df, "k").collect()}
    two = {r["k"]: r["is_train"] for r in split(df.repartition(7), "k").collect()}
    assert one == two
    share = sum(one.values()) / len(one)
    assert 0.75 < share < 0.85
    dup = split(spark.createDataFrame([("x",), ("x",), (None,)], "k string"), "k").collect()
    assert dup[0]["is_train"] == dup[1]["is_train"]
