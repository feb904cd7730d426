"""Binary-classification evaluation by score threshold.

For each distinct score ``t``: ``tp`` and ``fp`` count the positive and
negative rows with ``score >= t`` (a label above 0.5 is positive), and ``P``
and ``N`` are the totals.  Precision, recall, false-positive rate, F-measures,
the PR and ROC curves and their trapezoid areas all derive from that table.

Scale.  A running sum ordered by score is a global window, which Spark runs in
one task.  Here the distinct scores are first cut into buckets at approximate
quantiles (a bounded list of cut points reaches the driver).  Per-bucket
totals (one row per bucket) give each bucket's offset, which is broadcast, and
the running sums then run inside each bucket in parallel.  Rows can carry a
``weight`` (a row standing for several identical rows).

Areas need no ordering at all: the previous curve point of threshold ``t`` is
``(tp - pos(t), fp - neg(t))``, so every trapezoid is a row expression and the
area is one distributed sum.

For very many distinct scores, :func:`approx_area` evaluates the exact curve
on a subset of thresholds, cut at quantiles of each class, and states a bound
on its error.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_counts(scored: DataFrame, score: str = "score", label: str = "label",
                 weight: str | None = None) -> DataFrame:
    """``(threshold, pos, neg)``: weighted positives and negatives per distinct score."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    is_pos = F.col(label) > F.lit(0.5)
    return scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(is_pos, w).otherwise(F.lit(0).cast("long"))).alias("pos"),
        F.sum(F.when(is_pos, F.lit(0).cast("long")).otherwise(w)).alias("neg"),
    )


def _bucketize(counts: DataFrame, buckets: int) -> DataFrame:
    if buckets > 1:
        probabilities = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(counts.approxQuantile("threshold", probabilities, 1.0 / (4 * buckets))))
    else:
        cuts = []
    if not cuts:
        return counts.withColumn("bucket", F.lit(0.0))
    splits = [float("-inf")] + cuts + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="threshold", outputCol="bucket", handleInvalid="keep")
    return bucketizer.transform(counts)


def confusion_from_counts(counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Cumulative counts per threshold from ``(threshold, pos, neg)``.

    Columns: threshold, pos, neg, tp, fp, P, N, point (1 for the highest
    threshold).  ``buckets`` = 1 runs one window over all rows, which is right
    only for a table known to be small; by default there are as many buckets as
    the session has shuffle partitions.
    """
    if buckets is None:
        buckets = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = _bucketize(counts, buckets)
    per_bucket = bucketed.groupBy("bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.count(F.lit(1)).alias("b_n")
    )
    # At most `buckets` + 1 rows: one window over them all is cheap.
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("neg_above"),
        F.coalesce(F.sum("b_n").over(above), F.lit(0)).alias("n_above"),
        F.sum("b_pos").over(everything).alias("P"),
        F.sum("b_neg").over(everything).alias("N"),
    )
    within = Window.partitionBy("bucket").orderBy(F.desc("threshold"))
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bucketed.join(F.broadcast(offsets), "bucket").select(
        "threshold",
        "pos",
        "neg",
        (F.col("pos_above") + F.sum("pos").over(running)).cast("long").alias("tp"),
        (F.col("neg_above") + F.sum("neg").over(running)).cast("long").alias("fp"),
        F.col("P").cast("long").alias("P"),
        F.col("N").cast("long").alias("N"),
        (F.col("n_above") + F.row_number().over(within)).cast("int").alias("point"),
    )


def confusion(scored: DataFrame, score: str = "score", label: str = "label", weight: str | None = None,
              buckets: int | None = None) -> DataFrame:
    """Cumulative confusion counts at every distinct score threshold."""
    return confusion_from_counts(score_counts(scored, score, label, weight), buckets)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == F.lit(0), F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def precision(tp: Column, fp: Column) -> Column:
    return _ratio(tp, tp + fp)


def recall(tp: Column, P: Column) -> Column:
    return _ratio(tp, P)


def fpr(fp: Column, N: Column) -> Column:
    return _ratio(fp, N)


def f_measure(p: Column, r: Column, beta: float = 1.0) -> Column:
    b2 = float(beta) * float(beta)
    return _ratio(F.lit(1.0 + b2) * p * r, F.lit(b2) * p + r)


def threshold_metrics(conf: DataFrame) -> DataFrame:
    """threshold, tp, fp, precision, recall, fpr, f1, f2 from a confusion table."""
    p = precision(F.col("tp"), F.col("fp"))
    r = recall(F.col("tp"), F.col("P"))
    return conf.select(
        "threshold",
        "tp",
        "fp",
        p.alias("precision"),
        r.alias("recall"),
        fpr(F.col("fp"), F.col("N")).alias("fpr"),
        f_measure(p, r, 1.0).alias("f1"),
        f_measure(p, r, 2.0).alias("f2"),
    )


def pr_curve(conf: DataFrame, anchor: str = "one") -> DataFrame:
    """(point, recall, precision): an anchor at point 0, then one point per threshold.

    ``anchor='one'`` starts at (0, 1); ``'first'`` starts at (0, precision of
    the highest threshold).
    """
    points = conf.select(
        "point", recall(F.col("tp"), F.col("P")).alias("recall"), precision(F.col("tp"), F.col("fp")).alias("precision")
    )
    if anchor == "one":
        start = points.sparkSession.range(1).select(
            F.lit(0).alias("point"), F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision")
        )
    elif anchor == "first":
        start = points.filter(F.col("point") == 1).select(
            F.lit(0).alias("point"), F.lit(0.0).alias("recall"), "precision"
        )
    else:
        raise ValueError("anchor must be 'one' or 'first'")
    return start.unionByName(points)


def roc_curve(conf: DataFrame) -> DataFrame:
    """(point, fpr, tpr): (0, 0), one point per threshold, then (1, 1)."""
    points = conf.select(
        "point", fpr(F.col("fp"), F.col("N")).alias("fpr"), recall(F.col("tp"), F.col("P")).alias("tpr")
    )
    start = points.sparkSession.range(1).select(F.lit(0).alias("point"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = conf.agg((F.count(F.lit(1)) + F.lit(1)).cast("int").alias("point")).select(
        "point", F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr")
    )
    return start.unionByName(points).unionByName(end)


def with_previous(conf: DataFrame) -> DataFrame:
    """Add ``tp_prev`` and ``fp_prev``: the counts of the previous (higher) threshold."""
    return conf.withColumn("tp_prev", F.col("tp") - F.col("pos")).withColumn("fp_prev", F.col("fp") - F.col("neg"))


def roc_area_sum() -> Column:
    """Aggregate over :func:`with_previous` rows: trapezoid area under ROC, anchors included."""
    x, x0 = fpr(F.col("fp"), F.col("N")), fpr(F.col("fp_prev"), F.col("N"))
    y, y0 = recall(F.col("tp"), F.col("P")), recall(F.col("tp_prev"), F.col("P"))
    trapezoid = (x - x0) * (y + y0) / F.lit(2.0)
    # The segment from the last threshold's point to the (1, 1) anchor.
    last_x = F.when(F.col("N") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    last_y = F.when(F.col("P") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    closing = (F.lit(1.0) - last_x) * (last_y + F.lit(1.0)) / F.lit(2.0)
    return F.coalesce(F.sum(trapezoid), F.lit(0.0)) + F.coalesce(F.max(closing), F.lit(0.5))


def pr_area_sum(anchor: str = "one") -> Column:
    """Aggregate over :func:`with_previous` rows: trapezoid area under PR from its anchor."""
    x, x0 = recall(F.col("tp"), F.col("P")), recall(F.col("tp_prev"), F.col("P"))
    y = precision(F.col("tp"), F.col("fp"))
    empty_prev = (F.col("tp_prev") + F.col("fp_prev")) == F.lit(0)
    start = F.lit(1.0) if anchor == "one" else y
    y0 = F.when(empty_prev, start).otherwise(precision(F.col("tp_prev"), F.col("fp_prev")))
    trapezoid = (x - x0) * (y + y0) / F.lit(2.0)
    return F.coalesce(F.sum(trapezoid), F.lit(0.0))


def area_under_roc(conf: DataFrame) -> DataFrame:
    """One row, ``area``: trapezoid area under the ROC curve, anchors included."""
    return with_previous(conf).agg(roc_area_sum().alias("area"))


def area_under_pr(conf: DataFrame, anchor: str = "one") -> DataFrame:
    """One row, ``area``: trapezoid area under the PR curve from its anchor."""
    return with_previous(conf).agg(pr_area_sum(anchor).alias("area"))


def summary(conf: DataFrame, pr_anchor: str = "one") -> DataFrame:
    """One row: rows, positives, negatives, area_under_roc, area_under_pr of a confusion table."""
    return with_previous(conf).agg(
        F.coalesce(F.max(F.col("P") + F.col("N")), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.max("P"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.max("N"), F.lit(0)).cast("long").alias("negatives"),
        roc_area_sum().alias("area_under_roc"),
        pr_area_sum(pr_anchor).alias("area_under_pr"),
    )


# Error bound of approx_area for the default settings, in absolute area.
APPROX_BINS = 2000
APPROX_RELATIVE_ERROR = 1e-5


def approx_counts(scored: DataFrame, score: str = "score", label: str = "label", bins: int = APPROX_BINS,
                  relative_error: float = APPROX_RELATIVE_ERROR) -> DataFrame:
    """``(threshold, pos, neg)`` per bin of scores, cut at quantiles of each class.

    The threshold of a bin is its smallest score, so each bin's curve point
    is an exact point of the full curve and the binned curve is the exact
    curve on a subset of its thresholds.  Each bin holds at most about
    ``1 / bins + 2 * relative_error`` of either class, apart from single
    scores that hold more by themselves; those are exact points anyway.
    Two passes over the rows: one quantile sketch per class, then one
    pre-aggregated count per bin.  At most ``2 * bins`` rows come out.
    """
    probabilities = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    accuracy = max(1, int(round(1.0 / relative_error)))
    is_pos = F.col(label) > F.lit(0.5)
    sketch = scored.groupBy(is_pos.alias("positive")).agg(
        F.percentile_approx(F.col(score).cast("double"), probabilities, accuracy).alias("cuts")
    )
    cuts = sorted({float(v) for row in sketch.collect() for v in (row["cuts"] or []) if v is not None})
    binned = scored.select(F.col(score).cast("double").alias("threshold"), F.col(label).alias("label"))
    if cuts:
        splits = [float("-inf")] + cuts + [float("inf")]
        binned = Bucketizer(splits=splits, inputCol="threshold", outputCol="bin", handleInvalid="keep").transform(binned)
    else:
        binned = binned.withColumn("bin", F.lit(0.0))
    pos = F.col("label") > F.lit(0.5)
    return binned.groupBy("bin").agg(
        F.min("threshold").alias("threshold"),
        F.count_if(pos).cast("long").alias("pos"),
        F.count_if(~pos).cast("long").alias("neg"),
    ).drop("bin")


def approx_area(scored: DataFrame, curve: str = "roc", score: str = "score", label: str = "label",
                bins: int = APPROX_BINS, relative_error: float = APPROX_RELATIVE_ERROR) -> DataFrame:
    """Area under the ROC or PR curve for very many distinct scores, approximately.

    Error bound, with q = 1 / bins + 2 * relative_error (the largest share of
    a class inside one bin).  ROC: between two kept points the exact curve is
    monotone, so it deviates from their chord by at most the bin's width
    times its height over two; summed, the error is at most q / 2.  PR: the
    error is at most the sum over bins of (recall gained in the bin) x (how
    far precision swings inside it), so at most q times the total swing; the
    swing shrinks as counts grow, which keeps real errors far below q.
    """
    conf = confusion_from_counts(approx_counts(scored, score, label, bins, relative_error), buckets=1)
    if curve == "roc":
        return area_under_roc(conf)
    if curve == "pr":
        return area_under_pr(conf)
    raise ValueError("curve must be 'roc' or 'pr'")
