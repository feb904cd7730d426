"""The similarity join and its parts against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadlens.llm.components import components
from leadlens.llm.set_join import _close, _part_rows, linked, marks, part_keys, similar_groups, size_classes
from leadlens.llm.tables import join_counted


def expected(rows, k, percent):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in rows:
        words = (text or "").translate(fold).split()
        sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {(i, len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block", [1 << 19, 200])
def test_groups_equal_brute_force(spark, prose, block):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "Été"), (8, "été")]
    for base in range(3):
        words = prose(base, 60).split()
        for copy in range(8):  # copies drift apart word by word, so some links hold and some do not
            changed = [f"new{copy}" if copy and j % 60 in range(0, 4 * copy, 7) else w for j, w in enumerate(words)]
            rows.append((100 * (base + 1) + copy, " ".join(changed).upper() if copy % 2 else " ".join(changed)))
    rows += [(900, prose(0, 60)), (901, "x " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"component": F.lit(1), "n": F.lit("x")})
    for k, percent in ((4, 85), (5, 80)):
        found = {tuple(r) for r in similar_groups(docs, k, percent, block=block).collect()}
        assert found == expected(rows, k, percent)


def test_low_similarities_are_refused(spark):
    with pytest.raises(ValueError, match="at least 80"):
        similar_groups(spark.createDataFrame([], "doc_id long, text string"), percent=60)


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_linked_sets_share_a_key(percent):
    rng = np.random.default_rng(5)
    classes = size_classes(percent, 1 << 20)
    for size in (1, 2, 3, 7, 20, 150, 900):
        for spread in (1, 1, 1, 4) if size < 50 else (1, 1, 1):  # crowded hashes leave many parts empty
            low = rng.integers(0, (1 << 63) // spread, size).astype(np.uint64)
            a = np.unique(low * np.uint64(2))
            for lost in range(0, size * (100 - percent) // 100 + 1, 1 + size // 50):
                more = rng.integers(0, 1 << 63, max(0, size * (100 - percent) // percent - 2 * lost)).astype(np.uint64)
                b = np.unique(np.r_[rng.permutation(a)[lost:], more])
                shared = len(np.intersect1d(a, b))
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    keys = [part_keys(x, percent, classes)[0] for x in (a, b)]
                    assert set(keys[0]) & set(keys[1])
                    if spread == 1:
                        assert len(keys[0]) < 20 * size + 300


def test_common_keys_leave_a_task_once(prose):
    texts = [prose(0, 60)] * 200 + [prose(i, 60) for i in range(1, 100)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    rows = pa.Table.from_batches(_part_rows([batch], 5, 80)).to_pandas()
    assert rows.groupby("key").size().max() == 2
    met = rows.groupby("key")["node"].agg(["min", "max"])
    assert {(0, 2 * i) for i in range(1, 200)} <= set(met.itertuples(index=False, name=None))


@pytest.mark.parametrize("most", [1, 4096])
def test_sets_that_met_come_together_only_if_they_can_be_linked(most):
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 1 << 63, 100).astype(np.uint64)
    first, second, third = (np.r_[passage, rng.integers(0, 1 << 63, 200).astype(np.uint64)] for _ in range(3))
    second_changed = np.r_[second[30:], rng.integers(0, 1 << 63, 30).astype(np.uint64)]
    sets = [first, second, third, second_changed]
    rows = [{"hub": 0, "node": 2 * i, "n": len(s), "marks": marks(np.sort(s)).tobytes()} for i, s in enumerate(sets)]
    batches = [pa.RecordBatch.from_pylist(rows[:2]), pa.RecordBatch.from_pylist(rows[2:])]  # a group may span batches
    edges = {tuple(e.values()) for e in pa.Table.from_batches(_close(iter(batches), 80, most)).to_pylist()}
    assert edges == ({(2, 6)} if most > 1 else {(0, 2), (0, 4), (0, 6)})


def test_a_group_of_near_copies_has_fewer_edges_than_sets():
    rng = np.random.default_rng(4)
    common = rng.integers(0, 1 << 63, 280).astype(np.uint64)
    sets = [np.r_[common, rng.integers(0, 1 << 63, 20).astype(np.uint64)] for _ in range(100)]
    rows = [{"hub": 0, "node": 2 * i, "n": len(s), "marks": marks(np.sort(s)).tobytes()} for i, s in enumerate(sets)]
    edges = pa.Table.from_batches(_close(iter([pa.RecordBatch.from_pylist(rows)]), 80)).to_pylist()
    assert len(edges) == 99
    assert {e["b"] for e in edges} == {2 * i for i in range(1, 100)}


def test_links_connect_what_is_similar():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, np.r_[base[8:], np.uint64(500)], np.r_[base[16:], np.uint64(600)], base + np.uint64(1000)]
    assert {frozenset(p) for p in linked(sets, 85)} == {frozenset((0, 1)), frozenset((1, 2))}
    assert linked(sets, 85, np.array([0, 0, 0, 1])) == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_join_of_frequent_and_rare_keys(spark):
    rows = spark.createDataFrame([(0 if i % 3 else i, i) for i in range(6000)] + [(None, -1)], "k long, i long")
    few = rows.groupBy("k").agg(F.min("i").alias("low"), F.count("*").alias("many"))
    found = {tuple(r) for r in join_counted(rows, few, ["k"], rows.count()).select("i", "low").collect()}
    assert found == {(i, 0 if i % 3 else i) for i in range(6000)}
