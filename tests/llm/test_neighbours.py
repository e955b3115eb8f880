import numpy as np
from pyspark.sql import functions as F

from alertlens.llm.neighbours import fit_router, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, part int, score string"


def brute_force(ids, x, queries, k=5):
    out = {}
    for q in queries:
        i = ids.index(q)
        score = (x * x[i]).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((x[i] * x[i]).sum()))
        out[q] = [ids[j] for j in np.lexsort((ids, -score)) if ids[j] != q][:k]
    return out


def test_recall_on_clustered_and_repeated_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 16)) * 0.6).astype(np.float32)
    x[1000:2500] = x[1000]
    ids = rng.permutation(9000)[:6000].tolist()
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in zip(ids, x.tolist())], SCHEMA)
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    truth = brute_force(ids, x.astype(np.float64), [i for i in ids if i % 50 == 0])
    assert found.keys() == truth.keys() and all(len(v) == 5 for v in found.values())
    assert np.mean([len(set(found[q]) & set(truth[q])) / 5 for q in truth]) >= 0.9


def test_searched_parts_suffice_for_unseen_vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(300, 64))
    x = (centres[rng.integers(0, 300, 100_000)] + rng.normal(size=(100_000, 64))).astype(np.float32)
    router = fit_router(x[:8000], 128, 5, 0.97)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit[-1000:] @ unit.T
    near[np.arange(1000), np.arange(99_000, 100_000)] = -2
    nearest = np.argpartition(-near, 4, axis=1)[:, :5]
    homes = router.parts(x)[nearest, 0]
    searched = router.parts(x[-1000:])[:, : router.probes]
    assert (homes[:, :, None] == searched[:, None, :]).any(axis=2).mean() >= 0.97


def test_odd_vectors_take_no_part(spark):
    good = [[1.0, 0.0], [0.5, 0.5], [2.0, 0.0]]
    bad = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    df = spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(good + bad)] + [(None, [1.0, 1.0], 0, "")], SCHEMA)
    found = [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in nearest_neighbours(df, F.lit(True)).collect()]
    near = 0.707107
    assert sorted(found) == [(0, 1, 2, 1.0), (0, 2, 1, near), (1, 1, 0, near), (1, 2, 2, near), (2, 1, 0, 1.0), (2, 2, 1, near)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
