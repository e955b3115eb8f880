import hashlib
import random

import numpy as np

from alertlens.llm import exact_duplicates as ed


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return sorted(
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    )


def test_groups_match_brute_force(spark):
    rnd = random.Random(3)
    texts = [None, "", " ", "a", "A", "é", "é"] + [f"text {i} " * rnd.randrange(1, 90) for i in range(200)]
    rows = [(i * 17 % 4001, "hot" if i % 3 == 0 else rnd.choice(texts)) for i in range(3000)]
    df = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id long, text string, key int, bucket string")
    found = ed.exact_duplicates(df, bucket_bytes=5000)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)
    left = ed.without_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({x[1] for x in expected(rows)})


def test_equal_hashes_are_told_apart_by_their_bytes():
    import pyarrow as pa

    batch = lambda *rows: pa.RecordBatch.from_pylist([dict(zip(["bucket", "key", "text", "keep_id", "group_size"], r)) for r in rows])
    out = list(ed._owned(iter([batch((0, 5, "x", 3, 2), (0, 5, "y", 9, 1)), batch((0, 5, "x", 4, 1), (0, 6, "x", None, 1))])))
    rows = [(r["key"], r["position"], r["keep_id"], r["group_size"]) for b in out for r in b.to_pylist()]
    assert rows == [(5, 0, 4, 3), (5, 1, 9, 1), (6, 0, None, 1)]


def test_directory_splits_only_full_buckets():
    slots = np.array([9, 1, 1, 1, 0, 1, 1, 1])
    assert ed.grow_directory(slots, 100).tolist() == [0]
    assert ed.grow_directory(slots, 12).tolist() == [0, 1]
    assert ed.grow_directory(slots, 9).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


def test_empty_table_and_repeated_rows(spark):
    assert ed.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    df = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r.doc_id, r.kept) for r in ed.exact_duplicates(df).collect() if r.doc_id) == [(1, True)] * 2
    assert sorted((r.text, r.doc_id) for r in ed.without_duplicates(df).collect()) == [("a", 1), ("b", None)]
