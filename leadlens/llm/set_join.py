"""Exact n-gram Jaccard join that returns the groups of linked documents.

Two documents link when their sets of word n-grams have a Jaccard similarity
of at least ``percent`` / 100.  No pair list of a large group is ever built:

1. *Deal out.*  Linked sets differ in few elements.  The hash range is cut
   into more parts than that, so linked sets agree exactly in some part, and
   documents that agree in a part meet (``part_keys``).  Common passages make
   documents meet that are far from linked, ever more of them as the corpus
   grows.  So only those come together whose marks, a few bits for each n-gram,
   allow a link between them or with a set very close to them (``_close``).
2. *Join.*  Each group of such documents is joined by its inverted lists
   (``linked``): lists are ordered by set size and position, and whole blocks
   that cannot reach the required overlap are skipped.  A set that is linked to
   an earlier, highly similar one takes over that set's answers: what is
   already connected, or too far from the similar set, is not compared again.
3. *Connect.*  The links, a spanning forest of each group, give components.

Exact copies take part once.  A group with more than ``block`` n-grams is cut
into blocks whose pairs are joined in separate tasks, so no task depends on the
largest group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.components import components
from leadlens.llm.tables import join_counted, saved, small_batches, table
from leadlens.llm.words import gram_codes, mix, slices, word_codes

BLOCK = 1 << 20
#: Sets far from one another that each set of a group is compared with by its marks.
MOST_LEADERS = 4096


def text_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted set of n-gram hashes of each text of a column."""
    for _, part in slices(texts):
        grams, first = gram_codes(*word_codes(part), k)
        for a, b in itertools.pairwise(first):
            found = np.sort(grams[a:b])
            new = np.ones(len(found), np.bool_)
            np.not_equal(found[1:], found[:-1], out=new[1:])
            yield found[new]


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First size of each class; linked sets lie in the same or in neighbouring classes."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first, np.int64)


def part_keys(found: np.ndarray, percent: int, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that any two linked sets share one, and which of them belong to the next class up.

    Under the larger of two linked sets' classes, they differ in at most
    ``apart`` elements, so of ``apart + 1 + spare`` parts at least ``1 + spare``
    are equal.  Parts with few elements say little, so a set leaves out the
    ``spare`` lowest of its parts, ordered by their number of elements and then
    by their key.  The highest of the equal parts is never among those.  If even
    empty parts are too many, triples of the first empty places are added.
    """
    own = int(np.searchsorted(classes, len(found), side="right")) - 1
    sums = np.zeros(len(found) + 1, np.uint64)
    np.cumsum(mix(found + np.uint64(1)), out=sums[1:])
    keys, upper = [], []
    for up in (0, 1):
        apart = most_apart(own + up, percent, classes)
        spare = apart // 5 + 2
        parts = apart + 1 + spare
        place = np.arange(parts, dtype=np.uint64)
        cuts = np.full(parts + 1, len(found))
        cuts[:-1] = np.searchsorted(found, place * np.uint64((1 << 64) // parts))
        count = cuts[1:] - cuts[:-1]
        total = sums[cuts]
        key = mix(total[1:] - total[:-1] + mix(place + np.uint64((own + up) << 32)))
        height = np.minimum(count, 255).astype(np.uint64) << np.uint64(56) | key >> np.uint64(8)
        key = key[(height >= np.partition(height, spare)[spare]) & (count > 0)]
        if parts - np.count_nonzero(count) > spare:
            empty = np.flatnonzero(count == 0)
            # of two sets that share 1 + spare empty places, the first ones up to here share three
            empty = empty[: len(empty) - spare + 2].tolist()
            more = [hash((own + up, *c)) & (2**64 - 1) for c in itertools.combinations(empty, 3)]
            key = np.r_[key, np.array(more, np.uint64)]
        keys.append(key)
        upper.append(np.full(len(key), up, np.int64))
    return np.concatenate(keys), np.concatenate(upper)


def marks(found: np.ndarray) -> np.ndarray:
    """For each value of the hashes' last bits, whether an odd number of the set's hashes has it.

    The marks of two sets differ in at most as many bits as the sets in elements.
    There are two to four bits for an element.
    """
    bits = 64 << max((len(found) - 1).bit_length() - 5, 0)
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def class_marks(mark: np.ndarray, level: int, classes: np.ndarray) -> np.ndarray:
    """Marks folded to the width that all sets have which meet under a class."""
    width = 1 << max((int(classes[max(level - 1, 0)]) - 1).bit_length() - 5, 0)
    return np.bitwise_xor.reduce(mark.reshape(-1, width), axis=0) if len(mark) > width else mark


def most_apart(level: int, percent: int, classes: np.ndarray) -> int:
    """In how many elements two linked sets that meet under a class can differ."""
    return 2 * (100 - percent) * int(classes[level + 1] - 1) // (100 + percent)


def _set_sizes(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, bits = [], []
        for s in text_sets(batch["text"], k):
            found.append((len(s), int(mix(s).sum()), int(mix(s ^ np.uint64(0x5DEECE66D)).sum())))
            bits.append(marks(s).tobytes() if len(s) else None)
        n, one, two = np.array(found, np.uint64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(n.astype(np.int64)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(bits, pa.binary())],
            ["id", "n", "one", "two", "marks"],
        )


def _part_rows(batches: Iterator[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    classes = size_classes(percent, 1 << 40)
    for batch in batches:
        keys, nodes, known, held = [], [], {}, 0
        for i, found in zip(batch["id"].to_pylist(), text_sets(batch["text"], k), strict=True):
            if len(found):
                key, up = part_keys(found, percent, classes)
                keys.append(key)
                nodes.append(2 * i + up)
                own = int(np.searchsorted(classes, len(found), side="right")) - 1
                known[i] = own, marks(found)
                held += len(key)
            if held > 1 << 17:
                yield _key_batch(keys, nodes, known, percent, classes)
                keys, nodes, known, held = [], [], {}, 0
        if held:
            yield _key_batch(keys, nodes, known, percent, classes)


def _key_batch(
    keys: list[np.ndarray], nodes: list[np.ndarray], known: dict[int, tuple[int, np.ndarray]], percent: int, classes: np.ndarray
) -> pa.RecordBatch:
    """The nodes of each key, without those very close to its smallest one; these meet that one under a key of the pair's own.

    So a key that very many near copies have sends few rows from here instead of
    one for each of them.
    """
    key, node = np.concatenate(keys), np.concatenate(nodes)
    by = np.lexsort((node, key))
    key, node = key[by], node[by]
    new = np.r_[True, key[1:] != key[:-1]]
    hub = node[new][np.cumsum(new) - 1]
    apart = np.flatnonzero(hub != node)
    (hub, other), pair = np.unique(np.stack([hub[apart], node[apart]]), axis=1, return_inverse=True)
    close = np.zeros(len(hub), np.bool_)
    for at, (x, y) in enumerate(zip(hub.tolist(), other.tolist(), strict=True)):
        level = known[x >> 1][0] + (x & 1)
        one, two = (class_marks(known[z >> 1][1], level, classes) for z in (x, y))
        close[at] = len(one) == len(two) and np.bitwise_count(one ^ two).sum() <= most_apart(level, percent, classes) // 8
    stay = np.ones(len(key), np.bool_)
    stay[apart[close[pair.ravel()]]] = False
    hub, other = hub[close], other[close]
    pair = mix(mix(hub.view(np.uint64)) + other.view(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.r_[key[stay], pair, pair].view(np.int64)), pa.array(np.r_[node[stay], hub, other])], ["key", "node"]
    )


def _close(batches: Iterator[pa.RecordBatch], percent: int, most: int = MOST_LEADERS) -> Iterator[pa.RecordBatch]:
    """Edges that connect all linked sets of each group of sets that met; the rows of a group follow one another.

    A set is compared with the group's leaders and becomes one if none is very
    close.  Of two linked sets, the first is a leader or very close to one, which
    the second then cannot be far from.  Sets that stand for others, very close to
    them, are allowed for.  A group with more than ``most`` leaders stays together.
    Leaders that edges connect already get one edge between them to a further set,
    so a group never has more edges than sets.
    """
    classes = size_classes(percent, 1 << 40)
    last, full = None, False
    for batch in batches:
        edges = []
        columns = (batch[c].to_pylist() for c in ("hub", "node", "n", "marks"))
        for hub, node, n, bits in zip(*columns, strict=True):
            if hub != last:
                last, full, leaders = hub, False, []
                level = int(np.searchsorted(classes, n, side="right")) - 1 + (node & 1)
                apart = most_apart(level, percent, classes)
            mark = class_marks(np.frombuffer(bits, np.uint64), level, classes)
            if not leaders:
                leaders, held, root = [node], mark[None].copy(), np.zeros(1, np.int64)
                continue
            if full or len(mark) != held.shape[1]:
                edges.append((leaders[0], node))
                continue
            gap = np.bitwise_count(held[: len(leaders)] ^ mark).sum(axis=1)
            near = np.flatnonzero(gap <= apart + 2 * (apart // 8) + apart // 4)
            joined, first = np.unique(root[near], return_index=True)
            edges.extend((leaders[at], node) for at in near[first].tolist())
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
            if gap.min() > apart // 4:
                if len(leaders) == len(held):
                    held = np.concatenate([held, np.zeros_like(held)])
                held[len(leaders)] = mark
                root = np.append(root, joined[0] if len(joined) else len(leaders))
                leaders.append(node)
                if len(leaders) > most:
                    full = True
                    edges.extend((leaders[0], other) for other in leaders[1:])
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def linked(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (as index pairs) that connect all sets of a group which links connect.

    Sets of equal ``side`` are not compared, if sides are given.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    flat = np.concatenate([sets[i] for i in order])
    token, many = np.unique(flat, return_inverse=True, return_counts=True)[1:]
    rank = np.argsort(np.argsort(many, kind="stable"), kind="stable")[token]  # rare n-grams first
    first = np.r_[0, np.cumsum(size)]
    rows = [np.sort(rank[a:b]) for a, b in itertools.pairwise(first)]
    reach = [int(n) - -(-percent * int(n) // 100) + 1 for n in size]  # a linked set shares one of so many

    # inverted lists over the leading n-grams, in blocks of one set size, by position
    lead = np.concatenate([r[:p] for r, p in zip(rows, reach, strict=True)])
    owner = np.repeat(np.arange(len(rows)), reach)
    place = np.concatenate([np.arange(p) for p in reach])
    by = np.lexsort((place, size[owner], lead))
    lead, owner, place = lead[by], owner[by], place[by]
    edge = np.flatnonzero(np.r_[True, (np.diff(lead) != 0) | (np.diff(size[owner]) != 0)])
    block_end, block_token, block_size = np.r_[edge[1:], len(lead)], lead[edge], size[owner[edge]]

    root = np.arange(len(rows))
    leader = np.arange(len(rows))  # the similar set whose answers a set takes over
    far = np.zeros(len(rows))  # distance to it
    flag = np.zeros(len(token), np.bool_)
    flat = np.concatenate(rows)
    links = []

    def overlap(many: np.ndarray) -> np.ndarray:
        """Elements that each of these sets shares with the flagged one."""
        n = size[many]
        at = np.repeat(first[many] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        return np.add.reduceat(flag[flat[at]].astype(np.int64), np.r_[0, np.cumsum(n)[:-1]])

    for x in range(1, len(rows)):
        near = []
        for i, t in enumerate(rows[x][: reach[x]]):
            a, b = np.searchsorted(block_token, (t, t + 1))
            if b - a == 1 and block_end[a] - edge[a] == 1:
                continue  # only this set has it
            for j in range(a + int(np.searchsorted(block_size[a:b] * 100, percent * size[x])), b):
                if block_size[j] > size[x]:
                    break
                need = -(-percent * (size[x] + block_size[j]) // (100 + percent))
                if size[x] - i < need:
                    continue
                stop = edge[j] + np.searchsorted(place[edge[j] : block_end[j]], block_size[j] - need, side="right")
                near.append(owner[edge[j] : stop])
        if not near:
            continue
        near, hits = np.unique(np.concatenate(near), return_counts=True)
        old = near < x
        if side is not None:
            old &= side[[order[y] for y in near]] != side[order[x]]
        near, hits = near[old], hits[old]
        flag[rows[x]] = True
        near = near[np.argsort(-hits, kind="stable")]
        apart: dict[int, float] = {}
        while len(near):
            now, near = near[:16], near[16:]
            shared = overlap(now)
            union = size[x] + size[now] - shared
            for y in now[100 * shared >= percent * union]:
                if root[x] != root[y]:
                    links.append((order[x], order[int(y)]))
                    root[root == root[x]] = root[y]
            gap = 1 - shared / union
            if leader[x] == x and gap.min() * 100 <= 100 - percent:
                best = int(now[gap.argmin()])
                if leader[best] == best:
                    leader[x], far[x] = best, gap.min()
            apart.update(zip(now.tolist(), gap.tolist(), strict=True))
            near = near[root[near] != root[x]]
            known = np.array([apart.get(int(leader[y]), -1.0) for y in near])
            # the triangle inequality holds for this distance
            near = near[(known < 0) | (known - far[near] <= (100 - percent) / 100 + 1e-9)]
        flag[rows[x]] = False
    return links


def _group_links(batches: Iterator[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Join each group; the rows of a group follow one another, possibly over several batches."""

    def join(ids: list[int], sides: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        split = len(set(sides)) > 1
        pairs = linked(sets, percent, np.array(sides) if split else None) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[x] for x, _ in pairs], pa.int64()), pa.array([ids[y] for _, y in pairs], pa.int64())], ["a", "b"]
        )

    last, held = None, ([], [], [])
    for batch in batches:
        groups = zip(*(batch[c].to_pylist() for c in ("group", "low", "high")), strict=True)
        for group, i, side, found in zip(
            groups, batch["id"].to_pylist(), batch["side"].to_pylist(), text_sets(batch["text"], k), strict=True
        ):
            if group != last and held[0]:
                yield join(*held)
                held = ([], [], [])
            last = group
            for kept, value in zip(held, (i, side, found), strict=True):
                kept.append(value)
    if held[0]:
        yield join(*held)


def similar_groups(
    docs: DataFrame, k: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", block: int = BLOCK
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer than ``k`` words is one n-gram; a null or blank text has
    none and links with nothing.  ``component_id`` is the smallest id reachable
    over links.  Ids are whole numbers and unique; rows without one are left out.
    Other columns of ``docs`` are ignored.  An empty table gives an empty result.
    ``percent`` is 80 to 99: less alike sets would leave most parts empty.
    """
    if not 80 <= percent < 100:
        raise ValueError("percent must be at least 80 and below 100")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    with small_batches(docs.sparkSession):
        sizes, found = _groups(docs, k, percent, block)
    return (
        sizes.select("id", "n")
        .join(found, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )


def _groups(docs: DataFrame, k: int, percent: int, block: int) -> tuple[DataFrame, DataFrame]:
    """Set sizes of all documents, and ``id``, ``component`` of the linked ones; both computed and saved."""
    sizes = saved(docs.mapInArrow(partial(_set_sizes, k=k), "id long, n long, one long, two long, marks binary"), "set-sizes")
    full = sizes.where("n > 0").select("id", "n", "one", "two")
    copies = full.groupBy("one", "two", "n").agg(F.min("id").alias("kept"), F.count("*").alias("many"))
    copies = saved(join_counted(full, copies, ["one", "two", "n"], full.count()).select("id", "n", "kept"), "set-copies")

    keys = docs.mapInArrow(partial(_part_rows, k=k, percent=percent), "key long, node long")
    hub = F.expr("first(node) over (partition by key order by node rows between unbounded preceding and current row)")
    meets = saved(keys.withColumn("hub", hub).where("node <> hub").select("hub", "node").distinct(), "set-meetings")
    meets = meets.union(meets.select("hub", F.col("hub").alias("node")).distinct()).withColumn("id", F.expr("shiftright(node, 1)"))
    # merged at every size, as the marks grow with the documents; the hub has the smallest node and comes first
    meets = meets.join(sizes.select("id", "n", "marks").hint("merge"), "id").repartition("hub").sortWithinPartitions("hub", "node")
    meets = meets.select("hub", "node", "n", "marks").mapInArrow(partial(_close, percent=percent), "a long, b long")
    near = components(meets).select(F.expr("shiftright(node, 1)").alias("id"), (F.col("node") % 2).alias("up"), "component")
    near = saved(near.join(copies.where("id = kept").select("id", "n"), "id"), "set-groups")

    # sets of the lower class alone were met under their own class already
    weight = near.groupBy("component").agg(F.sum("n").alias("weight"), F.count("*").alias("many"), F.min("up").alias("up"))
    weight = weight.select("component", F.ceil(F.col("weight") / block).alias("blocks"), "many", F.expr("many > 1 and up = 0").alias("new"))
    side = F.pmod(F.xxhash64("id"), "blocks")
    tasks = join_counted(near, weight, ["component"], near.count()).where("new").select("id", "component", side.alias("side"), "blocks")
    tasks = tasks.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    # two blocks meet in one task, which compares across; each block also has a task of its own
    tasks = tasks.select(
        "id", F.col("component").alias("group"), F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side"
    )
    # merged at every size: the tasks grow with the documents, so a broadcast would not last
    rows = tasks.join(docs.hint("merge"), "id").repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id")
    links = rows.select("group", "low", "high", "id", "side", "text").mapInArrow(
        partial(_group_links, k=k, percent=percent), "a long, b long"
    )
    links = links.union(copies.where("id <> kept").select("id", "kept"))
    return sizes, components(links).withColumnRenamed("node", "id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents: word 4-grams, similarity of at least 0.85."""
    return similar_groups(table(spark, folder, "documents", "doc_id", "text"), k=4, percent=85)
