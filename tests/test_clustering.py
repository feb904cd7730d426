"""Assignment, cost and Lloyd iterations against NumPy brute force; MLlib fits by their laws."""

import numpy as np
import pytest

from leadlens.operators import clustering


def vectors(spark, points, ids=None):
    ids = ids or [str(i) for i in range(len(points))]
    return spark.createDataFrame([(i, [float(v) for v in p]) for i, p in zip(ids, points)],
                                 "id string, features array<double>")


def nearest(points, centres):
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def test_assign_and_cost_match_numpy(spark):
    rng = np.random.default_rng(3)
    pts = rng.integers(0, 10, size=(300, 4)).astype(float)
    centres = pts[:5].tolist()
    df = vectors(spark, pts.tolist())
    got = [r["cluster"] for r in clustering.assign(df, centres).orderBy("id").collect()]
    ids = sorted(range(300), key=str)
    want, dist = nearest(pts, np.array(centres))
    assert got == [int(want[i]) for i in ids]
    assert clustering.cost(df, centres).first()["cost"] == pytest.approx(dist.sum())


def test_ties_go_to_lower_cluster(spark):
    df = vectors(spark, [[1.0, 0.0]])
    assert clustering.assign(df, [[0.0, 0.0], [2.0, 0.0]]).first()["cluster"] == 0


def test_seed_centres_order_by_first_id(spark):
    df = vectors(spark, [[3, 3], [1, 1], [3, 3], [2, 2], [9, 9]], ids=["20", "15", "5", "x", None])
    assert clustering.seed_centres(df, "id", k=3) == [[3.0, 3.0], [1.0, 1.0], [2.0, 2.0]]


def lloyd_numpy(points, centres, max_iter=20, tol=1e-4):
    c = np.array(centres, dtype=float)
    for _ in range(max_iter):
        lab, _ = nearest(points, c)
        new = c.copy()
        sizes = np.bincount(lab, minlength=len(c))
        for j in range(len(c)):
            if sizes[j]:
                new[j] = points[lab == j].mean(axis=0)
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if moved <= tol:
            break
    return c, sizes


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(m, 1.0, size=(100, 3)) for m in (0, 5, 10)])
    start = pts[[0, 1, 2]].tolist()
    final, sizes, _ = clustering.lloyd(vectors(spark, pts.tolist()), start)
    want, want_sizes = lloyd_numpy(pts, start)
    assert np.allclose(np.array(final), want, atol=1e-9)
    assert sizes == want_sizes.tolist()


def test_fit_recovers_planted_clusters(spark):
    rng = np.random.default_rng(8)
    means = [(0, 0), (20, 0), (0, 20)]
    pts = np.vstack([rng.normal(m, 0.5, size=(80, 2)) for m in means])
    model = clustering.fit_kmeans(vectors(spark, pts.tolist()), k=3, seed=1)
    found = sorted(tuple(round(v) for v in c) for c in clustering.model_centres(model))
    assert found == sorted(means)


def test_weights_equal_repeats(spark):
    pts = [[0.0, 0.0], [1.0, 1.0], [5.0, 5.0]]
    weighted = spark.createDataFrame([(p, w) for p, w in zip(pts, [3, 1, 2])], "features array<double>, weight long")
    repeated = vectors(spark, [pts[0]] * 3 + [pts[1]] + [pts[2]] * 2)
    centres = [[0.0, 0.0], [5.0, 5.0]]
    assert clustering.cost(weighted, centres, weight="weight").first() == clustering.cost(repeated, centres).first()
    a = clustering.lloyd(weighted, centres, weight="weight")
    b = clustering.lloyd(repeated, centres)
    assert np.allclose(a[0], b[0]) and a[1] == b[1]
