import math

import numpy as np
import pyarrow as pa

from tunekeep.llm import nearest
from tunekeep.llm.nearest import nearest_neighbours
from tunekeep.llm.similar_vectors import near_roots, nearest_e8, similar_vectors
from tunekeep.llm.staging import whole_groups

SCHEMA = "vec_id long, embedding array<float>, id int, part string"
ODD = [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23, [None] + [1.0] * 23]


def made_up_vectors(count, spread, seed=0):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(count // 8, 24))
    return (centres[draw.integers(len(centres), size=count)] + spread * draw.normal(size=(count, 24))).astype(np.float32)


def table(spark, vectors):
    rows = [(3 * k, v if v is None else [None if x is None else float(x) for x in v], 1, "x")
            for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def test_nearest_lattice_point():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    near = nearest_e8(x)
    doubled = (2 * near).astype(int)
    assert ((doubled % 2 == doubled[:, :1] % 2).all(axis=1) & (near.sum(axis=1) % 2 == 0)).all()
    # No point of this lattice is further than 1 from every lattice point.
    assert (((x - near) ** 2).sum(axis=1) <= 1 + 1e-9).all()


def test_links_equal_brute_force(spark):
    x = made_up_vectors(600, 0.28)
    x = np.concatenate([x, x[:20], 3 * x[20:30]])
    units = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    component = np.arange(len(x))
    while (fresh := np.minimum(component, np.where(linked, component, len(x)).min(axis=1))).tolist() != component.tolist():
        component = fresh
    want = {3 * k: (int(linked[k].sum()), 3 * int(component[k]), component[k] == k) for k in range(len(x))}
    want |= {3 * (len(x) + k): (0, 3 * (len(x) + k), True) for k in range(len(ODD))}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table(spark, [*x, *ODD])).collect()}
    assert got == want
    assert similar_vectors(table(spark, [])).count() == 0


def brute_neighbours(x, queries, k=20):
    scores = x[queries].astype(float) @ x.astype(float).T
    scores[np.arange(len(queries)), queries] = -np.inf
    return np.argsort(-scores, axis=1, kind="stable")[:, :k], scores


def test_small_tables_are_searched_whole(spark):
    x = made_up_vectors(60, 0.5)
    x[7] = x[8]
    vectors = table(spark, [*x, *ODD])
    got = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=100).collect()
    queries = [k for k in range(len(x)) if 3 * k % 20 == 0]
    near, scores = brute_neighbours(x, queries, 59)
    want = {(3 * q, rank + 1): (3 * int(v), scores[row, v])
            for row, q in enumerate(queries) for rank, v in enumerate(near[row])}
    assert {(r.query_id, r.rank): r.vec_id for r in got} == {key: v for key, (v, _) in want.items()}
    assert all(abs(r.score - want[r.query_id, r.rank][1]) < 1e-9 for r in got)
    assert nearest_neighbours(table(spark, []), table(spark, [])).count() == 0


def test_recall_of_the_index(spark):
    x = made_up_vectors(6000, 0.6) * np.random.default_rng(2).uniform(0.8, 1.2, (6000, 1)).astype(np.float32)
    vectors = table(spark, x)
    queries = [k for k in range(len(x)) if 3 * k % 20 == 0]
    near, _ = brute_neighbours(x, queries)
    want = {(3 * q, 3 * int(v)) for row, q in enumerate(queries) for v in near[row]}
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).collect()}
    assert len(got) == len(want)
    assert len(got & want) >= 0.9 * len(want)


def test_near_roots_join_rows_of_one_group_only():
    groups = np.array([1, 2, 2, 2, 2, 3, 3])
    ids = np.array([1, 2, 3, 4, 5, 6, 6])
    own = np.array([True, True, False, False, True, True, False])
    bits = np.array([0, 0, 0, 1, 255, 0, 0], np.uint64)[:, None]
    # Row 3 meets row 1; the last row of group 2 differs in more bits; group 3 holds one id twice.
    assert near_roots(groups, ids, own, bits, 1).tolist() == [0, 1, 1, 1, 4, 5, 6]


def test_whole_groups_span_batches():
    batches = [pa.record_batch({"k": pa.array(k, pa.int64())}) for k in ([1, 1], [1, 2, 3], [], [3], [4], [4, 5])]
    got = [t.column("k").to_pylist() for t in whole_groups(batches, "k")]
    assert sum(got, []) == [1, 1, 1, 2, 3, 3, 4, 4, 5]
    assert all(not set(x) & set(y) for x, y in zip(got, got[1:]))


def test_blocks_of_lists_change_no_result(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(600, 8))
    vectors = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)], "vec_id long, embedding array<double>")
    queries = vectors.filter("vec_id % 3 = 0")
    whole = nearest_neighbours(vectors, queries, k=5).collect()
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 70)
    assert sorted(nearest_neighbours(vectors, queries, k=5).collect()) == sorted(whole) and len(whole) == 1000
