"""Centroid clusters and hard negatives, each against a plain computation over all rows."""

import hashlib
import math

import numpy as np
import pytest

from gridpulse.llm import centroid_clusters, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row long, whole string, cluster string, width string, place int"


@pytest.fixture(scope="module")
def odd_vectors():
    """Clustered vectors with ties, equal rows and rows that can't take part."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 4))
    rows = [(i, (centres[i % 6] + random.normal(size=4) / 4).round(1).tolist(), i % 5) for i in range(400)]
    rows += [(1000 + i, [0.5, 0.5, -0.5, 0.0], i % 3) for i in range(60)]
    rows += [(2000, None, 1), (2001, [1.0, None, 0.0, 0.0], 1), (2002, [math.nan, 0.0, 0.0, 0.0], 1), (2003, [math.inf, 0.0, 0.0, 0.0], 1),
             (2004, [], 1), (2005, [1.0, 2.0], 1), (2006, [0.0] * 4, None)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, *[None] * 5) for r in rows], SCHEMA)


def finite(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def test_clusters_equal_plain_distances(spark, odd_vectors):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in odd_vectors if finite(v) and len(v) == 4]
    x = np.array([v for _, v in kept])
    first = sorted(range(len(kept)), key=lambda j: hashlib.sha256(f"3:{kept[j][0]}".encode()).hexdigest())[:8]
    centroids = x[first]
    for _ in range(11):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster, used = distances.argmin(axis=1), centroids
        centroids = np.array([x[cluster == c].sum(axis=0) // max(1, (cluster == c).sum()) if (cluster == c).any() else centroids[c] for c in range(8)])
    found = centroid_clusters.cluster_vectors(frame(spark, odd_vectors), width=4).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == [
        (i, c, d) for (i, _), c, d in zip(kept, cluster.tolist(), distances.min(axis=1).tolist())
    ]
    for r in found:
        own = distances.min(axis=1)[cluster == r.cluster].sum()
        name = hashlib.sha256(",".join(map(str, used[r.cluster])).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia, r.centroid_sha256) == (own, distances.min(axis=1).sum(), name)


def test_ties_go_to_the_smaller_centroid():
    centroids = np.array([[4, 0], [0, 0], [4, 0], [2, 9]])
    cluster, distance = centroid_clusters.nearest(np.array([[2, 0], [4, 0], [1, 0]]), centroids)
    assert cluster.tolist() == [0, 0, 1] and distance.tolist() == [4, 0, 1]


def test_few_and_huge_vectors(spark):
    assert centroid_clusters.cluster_vectors(frame(spark, [])).count() == 0
    rows = frame(spark, [(None, [1.0, 1.0], 1), (7, [1e300, 0.0], None), (7, [-1e300, 0.0], 1)])
    found = centroid_clusters.cluster_vectors(rows, width=2).collect()
    assert sorted(r.cluster for r in found) == [0, 1, 2] and {r.distance for r in found} == {0}


def plain_negatives(rows, anchor):
    rows = sorted({(i, l, tuple(math.floor(256 * x) for x in v)) for i, v, l in rows if l is not None and finite(v)})
    for n, (i, label, v) in enumerate(rows):
        if i % anchor == 0:
            others = [(-sum(a * b for a, b in zip(v, w)), j, m) for k, (j, m, w) in enumerate(rows) if k != n and len(w) == len(v)]
            others.sort()
            for positive, p, _ in [o for o in others if o[2] == label][:5]:
                window = [o for o in others if o[2] != label and -50 * positive <= -100 * o[0] <= -95 * positive]
                yield from ((i, p, r + 1, j, -positive, -s) for r, (s, j, _) in enumerate(window[:3]))


def test_negatives_equal_plain_search(spark, odd_vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)  # several blocks on both sides
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 70)
    vectors = frame(spark, odd_vectors)
    found = hard_negatives.hard_negatives(vectors, vectors["vec_id"] % 5 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(plain_negatives(odd_vectors, 5)) and len(found) > 500


@pytest.mark.parametrize("largest", [1, 300, 40_000, 1 << 22])
def test_packed_scores_are_exact(largest):
    random = np.random.default_rng(largest)
    a, b = random.integers(-largest, largest + 1, (7, 64)), random.integers(-largest, largest + 1, (11, 64))
    a[0], b[0], b[1] = largest, largest, -largest
    assert np.array_equal(np.concatenate([s for _, s in hard_negatives.packed_scores(a, b)]), a @ b.T)


def test_no_anchor_and_no_rows(spark):
    for rows in ([], [(1, [1.0], 1)], [(5, [1.0], 1)], [(5, [1e300], 1), (5, [1e300], 1), (6, [1.0], 2)]):
        vectors = frame(spark, rows)
        assert hard_negatives.hard_negatives(vectors, vectors["vec_id"] % 5 == 0).count() == 0
