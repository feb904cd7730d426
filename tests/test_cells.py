"""Cell rules: trimming, dictionary codes, numbers and decoding, on rows built here."""

import pytest
from pyspark.sql import functions as F

from leadlens.functions.cells import category_code, decode_value, fill_na, parse_number, strip_controls
from leadlens.operators.cleaning import encode, na_fill, validate
from leadlens.operators.features import decode, featurize
from leadlens.specs import LEADS, SALES


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_controls_removes_tabs_and_spaces(spark):
    assert one(spark, strip_controls, " \tFemale\t ") == "Female"
    assert one(spark, strip_controls, "Sr. Manager") == "Sr. Manager"


@pytest.mark.parametrize(
    "label,code",
    [(" Female \t", "10"), ("Yes", "0"), ("Director", "01000"), ("Male", "01"), ("Less than 25,000", "00000"),
     ("NA", "0"), (None, "0"), ("Widowed", "0")],
)
def test_category_codes(spark, label, code):
    assert one(spark, lambda c: category_code(c, LEADS.dictionary), label) == code


def test_fill_na_is_exact(spark):
    assert one(spark, fill_na, "NA") == "0"
    assert one(spark, fill_na, " NA") == " NA"
    assert one(spark, fill_na, "na") == "na"
    assert one(spark, fill_na, None) is None


def test_parse_number(spark):
    assert one(spark, lambda c: parse_number(c, "x"), " 3") == 3.0
    assert one(spark, lambda c: parse_number(c, "x"), "010") == 10.0
    assert one(spark, lambda c: parse_number(c, "x"), None) == 0.0
    with pytest.raises(Exception):
        one(spark, lambda c: parse_number(c, "x"), " NA")


def test_decode(spark):
    dec = LEADS.decoders["family_income"]
    assert one(spark, lambda c: decode_value(c, dec), 0.0, "double") == "Less than 25,000"
    assert one(spark, lambda c: decode_value(c, LEADS.decoders["job_level"]), 1.0, "double") == "intern"
    assert one(spark, lambda c: decode_value(c, LEADS.decoders["gender"]), 7.0, "double") is None


def lead_row(**cells):
    row = {c: "1" for c in LEADS.columns}
    row.update({"customer_id": "c1", "first_name": "Ann", "middle_name": "NA", "campaign_response": "No",
                "gender": "Male", "relationship_status": "Single", "job_level": "intern",
                "family_income": "Less than 25,000"})
    row.update(cells)
    return tuple(row[c] for c in LEADS.columns)


def leads_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LEADS.columns))


def test_encode_and_featurize_keep_null_numbers_in_place(spark):
    df = leads_df(spark, [lead_row(age=None, gender=None, customer_id="NA"), lead_row(age="NA")])
    enc = encode(df, LEADS).collect()
    assert enc[0]["customer_id"] == "0" and enc[0]["gender"] == "0" and enc[0]["age"] is None
    assert enc[1]["age"] == "0"
    feats = featurize(encode(df, LEADS), LEADS).collect()
    assert len(feats[0]["features"]) == 18
    assert feats[0]["features"][LEADS.feature_index("age")] == 0.0
    assert feats[0]["features"][LEADS.feature_index("family_size")] == 1.0


def test_decode_inverts_encode_for_known_labels(spark):
    rows = []
    labels = {c: list(LEADS.decoders[c].values()) for c in LEADS.categories}
    for i in range(6):
        cells = {c: labels[c][i % len(labels[c])] for c in LEADS.categories}
        rows.append(lead_row(**cells))
    df = leads_df(spark, rows)
    back = decode(featurize(encode(df, LEADS), LEADS), LEADS).collect()
    for i, r in enumerate(back):
        for c in LEADS.categories:
            assert r[c] == labels[c][i % len(labels[c])]


def test_na_fill_leaves_categories(spark):
    df = leads_df(spark, [lead_row(gender="NA", first_name="NA")])
    r = na_fill(df, LEADS).first()
    assert r["gender"] == "NA" and r["first_name"] == "0"


def test_validate_counts_kinds(spark):
    # Made-up cells covering each issue kind once.
    df = leads_df(spark, [lead_row(gender=" Male"), lead_row(gender="Unknown", age="x1"), lead_row(age=None)])
    got = {(r["column_name"], r["kind"]): r["cells"] for r in validate(df, LEADS).collect()}
    assert got[("gender", "padded")] == 1
    assert got[("gender", "unknown")] == 1
    assert got[("age", "not_number")] == 1
    assert got[("age", "null")] == 1
    assert ("middle_name", "na") in got


def test_sales_encode_any_column_hits_any_entry(spark):
    df = spark.createDataFrame([("c", "1", "red", " sports", "1", "2.0", "3", "NA")],
                               ", ".join(f"{c} string" for c in SALES.columns))
    r = encode(df, SALES).first()
    assert r["model"] == "001000" and r["colour"] == "001" and r["extras_count"] == "0"


@pytest.mark.parametrize("text", ["NaN", "Infinity", "5d", "0x1p3", "1 2", ""])
def test_only_decimal_numbers_are_numbers(spark, text):
    from leadlens.functions.cells import is_decimal, parse_number

    df = spark.createDataFrame([(text,)], "age string")
    assert df.select(is_decimal(F.col("age"))).first()[0] is False
    with pytest.raises(Exception, match="not a number in age"):
        df.select(parse_number(F.col("age"), "age")).collect()
    good = spark.createDataFrame([(" 010",), ("-2.5",), (".5",), ("3.",)], "age string")
    assert [r[0] for r in good.select(parse_number(F.col("age"), "age")).collect()] == [10.0, -2.5, 0.5, 3.0]


def test_generated_code_is_short_enough_to_compile(spark):
    """The JVM only interprets methods of more than 8,000 bytes."""
    import re

    from leadlens.functions.vectors import nearest_centre
    from leadlens.operators.cleaning import encode
    from leadlens.operators.features import featurize
    from leadlens.specs import LEADS

    def longest(df):
        text = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
        return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", text)))

    raw = spark.range(9).select(*[F.col("id").cast("string").alias(c) for c in LEADS.columns])
    rows = featurize(encode(raw, LEADS), LEADS)
    assert longest(rows) < 8000
    centres = [[float(k)] * len(LEADS.features) for k in range(7)]
    nearest = rows.select(nearest_centre(F.col("features"), centres).alias("n"))
    assert longest(nearest) < 8000
    assert [r.n.cluster for r in nearest.orderBy("n.cluster").collect()] == [0, 1, 1, 2, 3, 4, 4, 5, 6]
