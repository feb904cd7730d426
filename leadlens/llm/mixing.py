"""Mixing sources to target weights by a low-discrepancy schedule.

Golden-ratio points, mapped through the sources' cumulative shares, say which
source fills each slot, so every stretch of the mix holds the sources in close
to their target shares.  A source's documents are shuffled by a hash and cut
into blocks of equal size; its n-th slot takes its n-th block, starting over
after the last.  All steps are DataFrame operations, and running sums are taken
over many small buckets, so a source with most of the rows is no hot spot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import saved, table

#: Words in a block, at most.  Small sources get smaller blocks, so that their share stays exact.
BLOCK_WORDS = 4096
#: Documents (or slots) whose running sum one task takes at a time, about.
BUCKET_ROWS = 50_000
GOLDEN = (math.sqrt(5) - 1) / 2


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight, no source above ``most`` times its size.

    What a full source cannot take is shared again among the others.
    """
    target = [0.0] * len(sizes)
    open_ = {i for i, n in enumerate(sizes) if n > 0 and weights[i] > 0}
    left = total
    while open_ and left > 0:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] >= most * sizes[i]}
        for i in full or open_:
            target[i] = most * sizes[i] if full else share * weights[i]
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ -= full
    return target


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, most: int = 2, seed: int = 0
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
    Sources in code-point order, null last, have the repeating ``weights``; the
    mix takes ``budget`` times all words, and none of a source more than
    ``most`` times.  Empty documents are kept with 0.  The same documents give
    the same mix, however they are stored.  Sources are few: their totals, one
    row each, pass through the driver.
    """
    rows = docs.select("doc_id", "source", word_count("text").alias("size"))
    rows = saved(rows.withColumn("code", F.xxhash64("doc_id", F.lit(seed))), "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    target = fill_targets(
        [r["size"] for r in totals],
        [weights[i % len(weights)] for i in range(len(totals))],
        budget * sum(r["size"] for r in totals),
        most,
    )
    plan, shares, low = [], [], 0
    for i, (row, wanted) in enumerate(zip(totals, target, strict=True)):
        size = row["size"]
        block = max(1, min(BLOCK_WORDS, int(min(size, wanted)) // 512))
        blocks = -(-size // block)
        rounds = int(wanted // size) if size else 0
        slots = min(most * blocks, rounds * blocks + round((wanted - rounds * size) / block))
        plan.append((i, row["source"], size, float(wanted), block, blocks, slots, row["rows"] // BUCKET_ROWS + 16))
        low += slots
        shares.append(low)
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        plan, "k int, name string, source_size long, target double, block long, blocks long, slots long, buckets long"
    )
    sources = F.broadcast(sources)  # one row a source
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("name")))

    # where each document starts in its source's shuffled stream of words
    rows = rows.withColumn("bucket", F.floor((F.col("code") / 2.0**64 + 0.5) * F.col("buckets")))
    before = rows.groupBy("k", "bucket").agg(F.sum("size").alias("held"))
    before = before.select(
        "k", "bucket", F.expr("sum(held) over (partition by k order by bucket) - held").alias("base")
    )
    inside = "sum(size) over (partition by k, bucket order by code, doc_id rows unbounded preceding) - size"
    placed = rows.withColumn("inside", F.expr(inside)).join(before, ["k", "bucket"])
    start = F.when(F.col("size") > 0, F.col("base") + F.col("inside"))
    placed = placed.withColumn("start", start)

    # golden-ratio slots: a few more than needed, as each source stops at its own number
    wanted = math.ceil(low * 1.02) + 16 if low else 0
    point = (F.col("id") * GOLDEN) % 1.0 * low
    source = F.size(F.filter(F.lit([float(s) for s in shares] or [0.0]), lambda s: s <= point))
    slots = spark.range(wanted).select("id", source.alias("k"), F.floor(F.col("id") / BUCKET_ROWS).alias("bucket"))
    counts = slots.groupBy("k", "bucket").agg(F.count("*").alias("n"))
    counts = counts.select("k", "bucket", F.expr("sum(n) over (partition by k order by bucket) - n").alias("base"))
    turn = F.expr("row_number() over (partition by k, bucket order by id) - 1")
    slots = slots.withColumn("turn", turn).join(counts, ["k", "bucket"]).withColumn("turn", F.col("turn") + F.col("base"))
    slots = slots.join(sources.select("k", "blocks", "slots"), "k").where("turn < slots")
    times = slots.groupBy("k", (F.col("turn") % F.col("blocks")).alias("at")).agg(F.count("*").alias("times"))

    # each document meets the blocks that it reaches into
    pieces = placed.where("size > 0").select(
        "k", "start", "size", "block",
        F.explode(F.expr("sequence(start div block, (start + size - 1) div block)")).alias("at"),
    )
    part = F.least(F.col("start") + F.col("size"), (F.col("at") + 1) * F.col("block")) - F.greatest("start", F.col("at") * F.col("block"))
    taken = pieces.join(times, ["k", "at"]).groupBy("k", "start").agg(F.sum(part * F.col("times")).alias("taken"))
    return placed.join(taken, ["k", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: 150% of their words, sources weighing 5, 2 and 1 in turn."""
    return mix_sources(table(spark, folder, "documents", "doc_id", "source", "text"))
