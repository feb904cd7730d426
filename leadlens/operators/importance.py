"""How much a model's ranking owes to each feature."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators import metrics, propensity
from leadlens.operators.order import running_totals, with_next
from leadlens.session import saved

COPIES = 1 << 16


def split_counts(model: GBTClassificationModel) -> Counter:
    """How many inner nodes of the model's trees split on each feature, by its number."""
    return Counter(int(n) for tree in model.trees for n in re.findall(r"If \(feature (\d+)", tree.toDebugString))


def repeated(rows: DataFrame) -> DataFrame:
    """Each row ``weight`` times, numbered in ``copy``; a row with very many copies is spread over the tasks."""
    blocks = rows.withColumn("block", F.explode(F.expr(f"sequence(0L, (weight - 1) div {COPIES})")))
    blocks = blocks.repartition(*blocks.columns)
    last = F.least(F.col("weight") - 1, (F.col("block") + 1) * COPIES - 1)
    return blocks.withColumn("copy", F.explode(F.sequence(F.col("block") * COPIES, last))).drop("block", "weight")


def areas(scored: DataFrame, group: str) -> DataFrame:
    """``(group, area)``: the area under ROC of each group's scores."""
    positive = (F.col("label") > 0.5).cast("long")
    counts = scored.groupBy(group, F.col("probability").alias("threshold")).agg(F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg"))
    running = running_totals(counts, group, [F.desc("threshold")], ["pos", "neg"])
    curve = running.withColumnsRenamed({"pos_upto": "tp", "neg_upto": "fp", "pos_all": "P", "neg_all": "N"})
    return metrics.with_previous(curve).groupBy(group).agg(metrics.roc_area_sum().alias("area"))


def scramble_losses(model: GBTClassificationModel, test: DataFrame, features: tuple[str, ...], seed: int = 1) -> DataFrame:
    """Per feature: splits, base_area, scrambled_area and loss.

    ``test`` has ``features``, ``label`` and ``weight``, the number of rows that a
    row stands for.  All rows are put in one random order, fixed by ``seed``, and
    each takes the feature's value from the row after it, the last one from the
    first.  So every value is used once.  Features without a split cannot change
    a score and are not tried.  Without test rows there is no result.
    """
    splits = split_counts(model)
    rows = repeated(propensity.fold_examples(test, "weight"))
    rows = rows.select(F.xxhash64(F.lit(seed), "features", "label", "copy").alias("place"), "features", "label")
    rows = with_next(rows, around=True)

    def scrambled(i: int):
        return F.transform("features", lambda x, at: F.when(at == i, F.get("next.features", F.lit(i))).otherwise(x))

    # -1 stands for the features as they are
    tries = [F.struct(F.lit(-1).alias("feature"), F.col("features"))]
    tries += [F.struct(F.lit(i).alias("feature"), scrambled(i).alias("features")) for i in sorted(splits)]
    tried = rows.select("label", F.explode(F.array(*tries)).alias("try")).select("try.*", "label")
    found = saved(areas(propensity.score(model, tried), "feature"), "scrambled-areas")

    names = test.sparkSession.createDataFrame([(i, name, splits[i]) for i, name in enumerate(features)], "number int, name string, splits long")
    base = found.where("feature = -1").select(F.col("area").alias("base_area"))  # one row
    return names.join(F.broadcast(base)).join(found, F.col("number") == F.col("feature"), "left").select(
        F.col("name").alias("feature"), "splits", "base_area", F.coalesce("area", "base_area").alias("scrambled_area"),
        (F.col("base_area") - F.coalesce("area", "base_area")).alias("loss"),
    )
