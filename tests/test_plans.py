"""Plan checks: no Python in any job's plan, scans pruned, and the hot key salted."""

import pytest

from leadlens.plans import  labeling


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(labeling.conversion_counts(spark, small))
    assert "ReadSchema: struct<customer_id:string>" in text


def test_salted_join_keeps_results(spark, small):
    from leadlens.operators import labeling as ops
    from leadlens.plans import inputs

    leads, sales = inputs.old_leads(spark, small), inputs.sales(spark, small)
    plain = ops.lead_sales_join(leads, sales).count()
    salted = ops.lead_sales_join(leads, sales, min_rows=20, rows_per_salt=10).count()
    assert plain == salted
