"""Vector groups against a comparison of all pairs."""

import numpy as np
import pytest

from themescope.llm import vector_groups
from themescope.llm.vector_groups import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, code long"


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    rows = []
    for _ in range(120):
        base, label = rng.standard_normal(16), int(rng.integers(3))
        for _ in range(rng.integers(1, 6)):
            rows.append(((base + rng.normal(0, 0.05, 16)) * rng.uniform(0.1, 9), label if rng.random() < 0.95 else 7))
    rows += rows[:40]
    rows = [([float(np.float32(x)) for x in v], label) for v, label in rows]
    odd = [(None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None, *[1.0] * 15], 1), ([float("inf"), *[1.0] * 15], 1)]
    odd += [*odd, ([1.0, 1.0], 1), ([2.0, 2.0], 1), (rows[0][0], None), (rows[0][0], None)]
    rows = odd + rows
    vectors = spark.createDataFrame([(i * 2 + 1, v, c, "x", 0) for i, (v, c) in enumerate(rows)], SCHEMA).repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(vectors).collect()}

    n, links = len(rows), {i: set() for i in range(len(rows))}
    for i in range(12, n):
        for j in range(12, i):
            (a, c), (b, d) = rows[i], rows[j]
            if c is not None and c == d and len(a) == len(b):
                a, b = np.array(a), np.array(b)
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in links[i])]) for i in range(n)]
        if new == root:
            break
        root = new
    assert got == {i * 2 + 1: (len(links[i]), root[i] * 2 + 1, root[i] == i) for i in range(n)}


@pytest.mark.parametrize("tile", [4096, 70])
def test_all_links_of_a_group_larger_than_the_window_count(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_groups, "TILE", tile)
    rng = np.random.default_rng(5)
    x = (rng.standard_normal(16) + rng.normal(0, 0.1, (400, 16))).astype(np.float32)
    x = np.concatenate([x, x[:30]])
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    assert want.max() > 100
    vectors = spark.createDataFrame([(i, v.tolist(), 1, "x", 0) for i, v in enumerate(x)], SCHEMA).repartition(4)
    got = {r.vec_id: r.n_links for r in similar_vectors(vectors, passes=4, window=8).collect()}
    assert got == dict(enumerate(want.tolist()))


def test_passes_go_on_while_they_find_more(spark):
    """Vectors of average cosine 0.9 and a window of one place: the first passes find too little."""
    rng = np.random.default_rng(3)
    x = rng.standard_normal((4000, 64)) * np.sqrt(0.1 / 64)
    x[:, 0] += np.sqrt(0.9)
    x[:300] = x[300:600] + rng.normal(0, 0.018, (300, 64))
    x = x.astype(np.float32).astype(np.float64)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    similar = (unit @ unit.T >= 0.98).sum(1) > 1
    assert similar.sum() > 500
    vectors = spark.createDataFrame([(i, v.tolist(), 1, "x", 0) for i, v in enumerate(x)], SCHEMA).repartition(4)
    got = similar_vectors(vectors, passes=2, window=1).where("n_links > 0").select("vec_id").toPandas().vec_id.to_numpy()
    assert similar[got].all()
    assert len(got) > 0.95 * similar.sum()


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
