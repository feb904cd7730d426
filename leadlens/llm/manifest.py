"""Merkle manifests: one hash that vouches for every row of a dataset, and a proof for each row.

Rows are the leaves of one tree for each part of the dataset (such as a
language), and the roots of these trees are the leaves of the last tree.  Every
two nodes are hashed into one.  Ten levels of a tree at a time are built as one
block of up to 1,024 nodes and stored as a row with a link to its parent block,
so a tree of any size has few layers of rows and no task holds more than a block.

A recursive query then climbs from every leaf: each step joins the block that
holds the node, appends the siblings on the way to the block's top, and folds
them into the hash that is being checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import saved

#: Tree levels in one stored block.
LEVELS = 10
BLOCK = 1 << LEVELS

#: The tree over the roots of all others, whose keys are empty or start with "=".
LAST = "last"

# Nodes are kept as 32 bytes; what is hashed is their hexadecimal text.
_HASH = "unhex(sha2(lower(hex({})), 256))"

_LEVELS = f"""
reduce(
  slice(sequence(1, {LEVELS}), 1, if(nodes > {BLOCK}, {LEVELS}, int(ceil(log2(nodes))))),
  array(hashes),
  (levels, i) -> concat(levels, array(transform(
    sequence(0, (size(element_at(levels, -1)) - 1) div 2),
    j -> {_HASH.format("concat(element_at(levels, -1)[2 * j], coalesce(get(element_at(levels, -1), 2 * j + 1), X''))")}
  )))
)
"""

_CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT id, leaf, tree, 0 AS height, place, found AS folded, X'' AS proof, leaf AS top, leaf AS subroot FROM {{leaves}}
  UNION ALL
  SELECT id, leaf, up_tree, up_height, up_place,
         reduce(way, folded, (hash, s) -> {_HASH.format("concat(if(s.left, s.hash, X''), hash, if(s.left, X'', s.hash))")}),
         concat(proof, reduce(way, X'', (all, s) -> concat(all, s.hash))),
         block_top, if(tree = '{LAST}', subroot, block_top)
  FROM (
    SELECT c.*, b.up_tree, b.up_height, b.up_place, element_at(b.levels, -1)[0] AS block_top,
           transform(slice(b.levels, 1, size(b.levels) - 1), (level, i) -> struct(
             shiftright(c.place, i) % 2 = 1 AS left,
             coalesce(get(level, int(shiftright(c.place % {BLOCK}, i) ^ 1)), X'') AS hash)) AS way
    FROM climb c JOIN {{blocks}} b ON b.tree = c.tree AND b.height = c.height AND b.block = c.place div {BLOCK}
  )
)
SELECT id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(top)) AS root,
       sha2(lower(hex(proof)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, folded = top AS verified
FROM climb WHERE tree IS NULL
"""


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, and null as a hyphen."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place``: the number of each node in its tree, from 0, found without bringing a tree together."""
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "tree-order")
    rows = rows.withColumn("part", F.expr("shiftright(row, 33)"))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = runs.select("tree", "part", F.expr("first - (sum(n) over (partition by tree order by part) - n)").alias("shift"))
    return rows.join(before, ["tree", "part"]).withColumn("place", F.col("row") - F.col("shift")).drop("row", "part", "shift")


def _tree_blocks(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of all trees from their leaves up (``tree``, ``place``, ``hash``), one table for each layer."""
    layers: list[DataFrame] = []
    while True:
        nodes = nodes.select("tree", "place", "hash")
        total = nodes.groupBy("tree").agg(F.count("*").alias("nodes"))
        blocks = nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(
            F.expr("transform(array_sort(collect_list(struct(place, hash))), n -> n.hash)").alias("hashes")
        )
        layer = blocks.join(total, "tree").select("tree", F.lit(len(layers)).alias("height"), "block", "nodes", F.expr(_LEVELS).alias("levels"))
        layers.append(saved(layer, "tree-blocks"))
        nodes = layers[-1].where(F.col("nodes") > BLOCK).select("tree", F.col("block").alias("place"), F.expr("element_at(levels, -1)[0]").alias("hash"))
        if nodes.isEmpty():
            return layers


def _linked(layers: list[DataFrame], last: DataFrame | None) -> DataFrame:
    """All blocks with the place of their top node in the block above; a tree's last block leads on to ``last``."""
    blocks = layers[0]
    for layer in layers[1:]:
        blocks = blocks.union(layer)
    inner = blocks.where(F.col("nodes") > BLOCK).select(
        "tree", "height", "block", "levels", F.col("tree").alias("up_tree"), (F.col("height") + 1).alias("up_height"), F.col("block").alias("up_place")
    )
    tops = blocks.where(F.col("nodes") <= BLOCK).select("tree", "height", "block", "levels")
    if last is None:
        tops = tops.select("*", F.lit(None).cast("string"), F.lit(0), F.lit(0).cast("long"))
    else:
        tops = tops.join(last.select(F.col("key").alias("tree"), "place"), "tree").select("tree", "height", "block", "levels", F.lit(LAST), F.lit(0), "place")
    return inner.union(tops)


def build(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the manifest of ``rows`` (``id``, ``part``, ``leaf``); returns its leaves and its blocks.

    Parts are ordered by their UTF-8 bytes, null first, and leaves in a part by
    id, null first, then by hash, so repeated rows are leaves of their own.
    Further columns stay with the leaves.  An empty table has no blocks.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))
    leaves = saved(_placed(saved(rows.withColumn("tree", key).drop("part"), "leaves"), "id", "leaf"), "tree-leaves")
    layers = _tree_blocks(leaves.withColumnRenamed("leaf", "hash"))
    tops = [layer.where(F.col("nodes") <= BLOCK).select(F.lit(LAST).alias("tree"), F.col("tree").alias("key"), F.expr("element_at(levels, -1)[0]").alias("hash")) for layer in layers]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.union(more)
    roots = saved(_placed(roots, "key"), "tree-roots")
    return leaves, saved(_linked(layers, roots).union(_linked(_tree_blocks(roots), None)), "manifest")


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Within this block, recursive queries may return more rows than Spark's default of a million."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def verify(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """Climb from every leaf to the root with the hash ``found`` now in its place, null standing for none.

    Returns ``id``, ``leaf``, ``subroot`` (of its part), ``root``, ``proof_sha256``
    (a digest of all siblings on the way), ``folded_root`` and ``verified``:
    whether the hash that was found leads to the root.
    """
    spark = leaves.sparkSession
    leaves = leaves.select("id", "leaf", "tree", "place", F.coalesce("found", F.lit(b"")).alias("found"))
    with _any_number_of_rows(spark):
        return saved(spark.sql(_CLIMB, leaves=leaves, blocks=blocks), "verified")
