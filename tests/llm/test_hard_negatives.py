import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, score double"


def by_hand(rows):
    rows = [(i, [math.floor(256 * x) for x in v], c) for i, v, c, _ in rows if i is not None and c is not None and v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, u, label in rows:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, c) for i, v, c in rows if i != a)
        for ps, p, _ in [r for r in scored if r[2] == label][:5]:
            hard = [(ns, n) for ns, n, c in scored if c != label and 80 * -ps <= 100 * -ns <= 100 * -ps]
            out += [(a, p, rank, n, -ps, -ns) for rank, (ns, n) in enumerate(hard[:5], 1)]
    return sorted(out)


def made_up_rows(n, seed):
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(4)] for _ in range(5)]
    rows = []
    for i in range(n):
        c = rnd.choice(centres)
        size = rnd.choice([0.1, 1, 3])
        rows.append((i, [size * (x + rnd.gauss(0, 0.2)) for x in c], rnd.randrange(3), 0.5))
    same = [0.5, 0.25, 0.0, -1.0]
    rows += [(n + i, same, i % 2, 0.5) for i in range(n // 3)]  # many equal vectors
    odd = [None, [], [0.0] * 4, [float("nan"), 1.0, 1.0, 1.0], [None, 1.0, 1.0, 1.0], [float("inf"), 1.0, 1.0, 1.0], [1.0, 2.0]]
    rows += [(10 * (n + i), v, 1, 0.5) for i, v in enumerate(odd)]
    return rows + [(None, same, 1, 0.5), (7 * n, same, None, 0.5)]


@pytest.mark.parametrize("step, block, group", [(1024, 1 << 21, 1 << 17), (16, 300, 60)])
def test_results_equal_a_full_comparison(spark, monkeypatch, step, block, group):
    monkeypatch.setattr(hn, "_STEP", step)
    monkeypatch.setattr(hn, "_BLOCK_VALUES", block)
    monkeypatch.setattr(hn, "_GROUP_VALUES", group)
    monkeypatch.setattr(hn, "_CLUSTER_ROWS", 4)
    rows = made_up_rows(300, 1)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows)


def test_walks_end_early_without_losing_rows(monkeypatch):
    rng = np.random.default_rng(3)
    values = rng.integers(-9, 9, (4000, 8)) * rng.integers(1, 200, (4000, 1))
    rows = hn.Vectors(np.arange(4000), np.zeros(4000, int), values)
    members = hn.Vectors(np.array([-1, -2]), np.zeros(2, int), np.array([[5, 5, 5, 5, 1, 1, 1, 1], [5, 5, 5, 5, 1, 1, 1, 2]]))
    compared = []
    monkeypatch.setattr(hn, "_STEP", 100)
    lexsort = np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: compared.append(1) or lexsort(keys))
    member, _, row, score = hn.walk(members, rows, np.full((2, 1), hn._LEAST), np.full((2, 1), hn._MOST), True, 5)
    for m in range(2):
        scores = values @ members.values[m]
        assert row[member == m].tolist() == lexsort((rows.ids, -scores))[:5].tolist()
    assert len(compared) < 30  # of 40 steps


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(0, [float(1 << 22), 1.0], 0), (1, [float(1 << 22), 1.0], 0), (2, [float(1 << 22), 0.0], 1), (3, [float(1 << 22), 1 / 256], 1)]
    found = hn.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") == 0).collect()
    assert [(r.negative_id, r.negative_score) for r in found] == [(3, 2**60 + 256), (2, 2**60)]


def test_tables_without_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, F.lit(True)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame(made_up_rows(9, 1), SCHEMA), F.lit(False)).count() == 0
