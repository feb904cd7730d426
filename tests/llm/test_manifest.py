"""Merkle manifests against trees folded by hand, and proofs of changed rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from leadlens.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def checked(spark, rows):
    """rows: (id, part, value now, value when the manifest was built)"""
    df = spark.createDataFrame(rows, "id long, part string, now string, old string")
    leaves = df.select("id", "part", manifest.row_hash(F.col("id"), F.col("old")).alias("leaf"), manifest.row_hash(F.col("id"), F.col("now")).alias("found"))
    return manifest.verify(*manifest.build(leaves)).collect()


def test_small_trees_by_hand(spark):
    rows = [(3, "b", "x", "x"), (1, "b", "é", "é"), (2, "b", None, None), (9, None, "", ""), (5, "a", "changed", "as it was")]
    found = {r["id"]: r for r in checked(spark, rows)}
    leaf = {1: h("1:12:é"), 2: h("1:2-"), 3: h("1:31:x"), 9: h("1:90:"), 5: h("1:59:as it was")}
    assert {i: r["leaf"] for i, r in found.items()} == leaf
    b = h(h(leaf[1], leaf[2]), h(leaf[3]))
    root = h(h(leaf[9], leaf[5]), h(b))
    assert {r["root"] for r in found.values()} == {root}
    assert (found[1]["subroot"], found[9]["subroot"]) == (b, leaf[9])
    assert found[3]["proof_sha256"] == h(h(leaf[1], leaf[2]), h(leaf[9], leaf[5]))
    assert found[5]["proof_sha256"] == h(leaf[9], h(b))
    assert {i: r["verified"] for i, r in found.items()} == {1: True, 2: True, 3: True, 9: True, 5: False}
    assert found[5]["folded_root"] == h(h(leaf[9], h("1:57:changed")), h(b))


@pytest.mark.parametrize("n", [1, 1024, 2500])
def test_trees_of_several_blocks(spark, n):
    rows = [(i, "all", "v", "v" if i % 3 else "w") for i in range(n)]
    found = checked(spark, rows)
    leaves = [h(f"{len(str(i))}:{i}1:{'v' if i % 3 else 'w'}") for i in range(n)]
    assert len(found) == n and {r["root"] for r in found} == {root_of(leaves)}
    assert all(r["verified"] == (r["id"] % 3 > 0) and (r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_repeated_rows_and_empty_tables(spark):
    found = checked(spark, [(1, "a", "x", "x")] * 3)
    leaf = h("1:11:x")
    assert len(found) == 3 and {r["root"] for r in found} == {h(h(leaf, leaf), h(leaf))}
    assert all(r["verified"] for r in found)
    assert checked(spark, []) == []
