"""What buyers bought, counted by segment and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.operators.order import running_totals, with_next
from leadlens.session import saved

#: Up to which position ranked items are copied to all tasks, as most leads look there for their offers.
NEAR = 100


def items_by_segment(buyers: DataFrame, items: DataFrame) -> DataFrame:
    """``(lead_cluster, item, buyers)``: how many buyers of a segment bought an item at least once.

    ``buyers`` is one ``(customer_id, lead_cluster)`` per buyer; ``items`` has a
    row per sale.  Repeated purchases are folded in every task before the
    shuffle, so a customer with very many sales costs one row per distinct item.
    """
    bought = items.where("customer_id is not null").select("customer_id", "item").distinct()
    return bought.join(buyers, "customer_id").groupBy("lead_cluster", "item").agg(F.count("*").alias("buyers"))


def rank_items(counts: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add ``share``, ``lift`` and ``position`` to the counts of :func:`items_by_segment`.

    An item's position is 1 plus the number of items with more buyers in the
    segment.  It is found from how many items have each number of buyers, of
    which there are few, so no segment's items are sorted in one task.
    """
    segments = buyers.groupBy("lead_cluster").agg(F.count("*").alias("segment"))
    segments = segments.withColumn("everyone", F.expr("sum(segment) over ()"))  # one row a cluster
    level = counts.groupBy("lead_cluster", "buyers").agg(F.count("*").alias("items"))
    level = level.select(
        "lead_cluster", "buyers",
        F.expr("sum(items) over (partition by lead_cluster order by buyers desc) - items + 1").alias("position"),
    )
    popular = counts.groupBy("item").agg(F.sum("buyers").alias("all_buyers"))
    share = F.col("buyers") / F.col("segment")
    return counts.join(segments, "lead_cluster").join(level, ["lead_cluster", "buyers"]).join(popular, "item").select(
        "lead_cluster", "item", "buyers", share.alias("share"), (share / (F.col("all_buyers") / F.col("everyone"))).alias("lift"), "position"
    )


def offer_recall(counts: DataFrame, buyers: DataFrame, offers: DataFrame) -> DataFrame:
    """Per segment: its buyers, the items offered to each, the items they bought, and how many of these were offered.

    ``counts`` as from :func:`items_by_segment`, ``offers`` as distinct ``(lead_cluster, item)``.
    """
    both = counts.select("lead_cluster", "item", "buyers", F.lit(0).alias("offered")).union(
        offers.select("lead_cluster", "item", F.lit(0), F.lit(1))
    )
    # grouping matches items with null parts, which a join would not
    both = both.groupBy("lead_cluster", "item").agg(F.sum("buyers").alias("bought"), F.max("offered").alias("offered"))
    found = both.groupBy("lead_cluster").agg(
        F.sum("offered").alias("offered"), F.sum("bought").alias("bought"), F.sum(F.col("bought") * F.col("offered")).alias("hits")
    )
    segments = buyers.groupBy("lead_cluster").agg(F.count("*").alias("buyers"))
    return segments.join(found, "lead_cluster").select(
        "lead_cluster", "buyers", F.col("offered").cast("long").alias("offered"), "bought", "hits", F.try_divide("hits", "bought").alias("recall")
    )


def set_scores(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """``(segments, item, buyers)``: how many buyers in each distinct set of segments bought an item.

    There are few segments, so a join that deals items by segment would keep all
    items of one in the memory of a task.  The sets, of which there are few too, go to the items instead.
    """
    members = sets.select("segments").distinct().select("segments", F.explode("segments").alias("lead_cluster"))
    return counts.join(F.broadcast(members), "lead_cluster").groupBy("segments", "item").agg(F.sum("buyers").alias("buyers"))


def top_offers(leads: DataFrame, counts: DataFrame, bought: DataFrame, most: int = 10) -> DataFrame:
    """``(customer_id, position, item, buyers)``: the items that most buyers in a lead's segments bought, best first.

    ``leads`` has ``customer_id`` and ``lead_cluster``, one row or more a lead;
    ``counts`` is as from :func:`items_by_segment`; ``bought`` has a row per sale.
    Items that a lead bought are left out, ties go to the smaller item, and null
    ids take no part.

    Items are ranked once per distinct set of segments.  A lead who bought n
    items finds its offers among the first n + ``most`` of its set, so no lead
    is paired with a whole catalogue.
    """
    owned = saved(bought.where("customer_id is not null").select("customer_id", "item").distinct(), "owned-items")
    sets = leads.where("customer_id is not null").groupBy("customer_id").agg(F.array_sort(F.collect_set("lead_cluster")).alias("segments"))
    sets = sets.join(owned.groupBy("customer_id").agg(F.count("*").alias("owned")), "customer_id", "left")
    sets = saved(sets, "lead-segments")
    ranked = running_totals(set_scores(sets, counts).withColumn("n", F.lit(1)), "segments", [F.desc("buyers"), F.col("item")], ["n"])
    ranked = saved(ranked.select("segments", F.col("n_upto").alias("position"), "item", "buyers"), "ranked-items")

    # at most ``most`` rows for each set of segments
    best = F.broadcast(ranked.where(F.col("position") <= most))
    fresh = sets.where("owned is null").join(best, "segments").select("customer_id", F.col("position").cast("int").alias("position"), "item", "buyers")

    # All leads of a set share its first positions, so shuffled by position they would meet in a few tasks.
    # Far positions are reached only by leads who own about as many items.
    reach = F.explode(F.sequence(F.lit(1).cast("long"), F.col("owned") + most)).alias("position")
    reached = sets.where("owned is not null").select("customer_id", "segments", reach)
    near, far = F.col("position") <= NEAR, F.col("position") > NEAR
    found = reached.where(near).join(F.broadcast(ranked.where(near)), ["segments", "position"]).union(
        reached.where(far).join(ranked.where(far), ["segments", "position"])
    )
    both = found.select("customer_id", "item", "position", "buyers").union(
        owned.select("customer_id", "item", F.lit(None), F.lit(None))
    )
    # grouping matches items with null parts, which a join would not
    new = both.groupBy("customer_id", "item").agg(
        F.max("position").alias("rank"), F.max("buyers").alias("buyers"), F.count_if(F.col("position").isNull()).alias("owned")
    ).where("owned = 0")
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    return fresh.union(new.select("customer_id", position.alias("position"), "item", "buyers").where(F.col("position") <= most))


def next_purchases(purchases: DataFrame) -> DataFrame:
    """How often one car directly follows another among a customer's purchases.

    ``purchases`` has ``customer_id`` and ``number``, which orders a customer's
    purchases, then ``model`` and ``colour``; repeated rows count once and rows
    without id or number not at all.  ``share`` is the share of the customers who
    bought anything after the first car.  A customer with very many purchases is
    worked on in several ranges.
    """
    rows = purchases.where("customer_id is not null and number is not null").select("customer_id", "number", "model", "colour").distinct()
    pairs = with_next(rows).where("next.customer_id = customer_id").groupBy(
        "customer_id", "model", "colour", F.col("next.model").alias("next_model"), F.col("next.colour").alias("next_colour")
    ).agg(F.count("*").alias("times"))
    pairs = saved(pairs, "next-purchases")
    went_on = pairs.select("customer_id", "model", "colour").distinct().groupBy(
        F.col("model").alias("from_model"), F.col("colour").alias("from_colour")
    ).agg(F.count("*").alias("everyone"))
    found = pairs.groupBy("model", "colour", "next_model", "next_colour").agg(F.sum("times").alias("times"), F.count("*").alias("customers"))
    same = F.col("model").eqNullSafe(F.col("from_model")) & F.col("colour").eqNullSafe(F.col("from_colour"))
    return found.join(went_on, same).select(
        "model", "colour", "next_model", "next_colour", "times", "customers", (F.col("customers") / F.col("everyone")).alias("share")
    )
