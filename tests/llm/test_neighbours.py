"""Neighbour search against brute force on made-up vectors."""

import numpy as np

from tickvault.llm import neighbours

SCHEMA = "id long, vector array<float>, score string"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((3000, 16)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest(vectors, vectors.where("id % 50 = 0"), 10).collect()
    scores, hits = data.astype(float) @ data.astype(float).T, 0
    for query in range(0, 3000, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - scores[query, r.id]) < 1e-12 for r in own)
        assert own == sorted(own, key=lambda r: (-r.score, r.id))
        best = [i for i in np.argsort(-scores[query]) if i != query][:10]
        hits += len({r.id for r in own} & set(best))
    assert hits >= 0.9 * 600


def test_small_tables_are_searched_well(spark):
    rng = np.random.default_rng(5)
    for size, recall in ((21, 1.0), (400, 1.0), (2000, 0.95)):
        data = rng.standard_normal((size, 64))
        vectors = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(data)], SCHEMA)
        asked = range(0, size, max(1, size // 40))
        found = neighbours.nearest(vectors, vectors.where(f"id % {asked.step} = 0"), 20).collect()
        best = {(q, i) for q in asked for i in [i for i in np.argsort(-data @ data[q]) if i != q][:20]}
        assert len(found) == len(best)
        assert len(best & {(r.query_id, r.id) for r in found}) >= recall * len(best)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, [1.0, 0.5], None) for i in range(40)] + [(100 + i, v, None) for i, v in enumerate(odd)]
    rows += [(None, [1.0, 1.0], None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest(vectors, vectors.where("id IN (0, 3, 39, 100, 102, 103, 106)"), 5).collect()
    ids = {q: [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in {r.query_id for r in found}}
    assert ids == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 39: [0, 1, 2, 3, 4]}
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
