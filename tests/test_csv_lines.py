"""Parsing delivered CSV lines and ingestion rules, on lines built here."""

import datetime
from leadlens.sources import HeaderMismatch, read_csv
from leadlens.specs import SALES


SALES_HEADER = ",".join(SALES.headers)


def drops(spark, rows):
    when = datetime.datetime(2026, 1, 1)
    out = []
    line_id = 0
    for delivery, name, day, lines in rows:
        for no, text in enumerate(lines, start=1):
            out.append((line_id, delivery, "sales", name, when + datetime.timedelta(days=day), no, text))
            line_id += 1
    return spark.createDataFrame(
        out, "line_id long, delivery_id long, feed string, file_name string, arrived_at timestamp, line_no int, line string"
    )


def test_read_csv_checks_header(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "part.csv").write_text(SALES_HEADER + "\nc1,1,sports, red ,1,2.0,,4\n")
    df = read_csv(spark, str(good), SALES)
    r = df.first()
    assert df.columns == list(SALES.columns) and r["colour"] == " red " and r["price_band"] is None
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part.csv").write_text(SALES_HEADER.replace("Model", "model") + "\nc1,1,sports,red,1,2.0,3,4\n")
    try:
        read_csv(spark, str(bad), SALES)
    except HeaderMismatch:
        pass
    else:
        raise AssertionError("header mismatch not detected")
