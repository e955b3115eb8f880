import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from alertlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, tree int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """All levels of a tree, from its leaves to the single hash at the top."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def beside(levels, i):
    found = []
    for level in levels[:-1]:
        run = i // 16 * 16
        found += level[run:i] + level[i + 1 : run + 16]
        i //= 16
    return found


def by_hand(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        same = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[name] = same, climb([leaf_of(r) for r in same])
    top = climb([trees[n][1][-1][0] for n in names])
    out = []
    for k, name in enumerate(names):
        same, levels = trees[name]
        for i, row in enumerate(same):
            out.append((row[0], leaf_of(row), levels[-1][0], top[-1][0], h(*beside(levels, i), *beside(top, k))))
    return out


def found(spark, rows):
    manifest = merkle.merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3))
    out = manifest.select("doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")), merkle.folded_root(F.col("leaf"), F.col("path")).alias("folded"))
    return [tuple(r) for r in out.collect()]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, None: 1, "": 2}, {"a": 257, "é": 256, "z": 33, "B": 1}])
def test_hashes_equal_those_computed_by_hand(spark, sizes):
    rnd = random.Random(3)
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = rnd.choice([None, "", "Ünï 漢", "x" * 40, "word " * rnd.randrange(9)])
            rows.append((rnd.choice([None, rnd.randrange(-50, 10_000)]), source, rnd.choice([None, "en"]), rnd.choice([None, 5]), text, "clash", 1))
    rows.append(rows[0])  # a repeated row
    got = found(spark, rows)
    assert sorted(map(repr, [r[:5] for r in got])) == sorted(map(repr, by_hand(rows)))
    assert all(r[5] == r[3] for r in got)


def test_trees_of_several_blocks_and_many_sources(spark, monkeypatch):
    monkeypatch.setattr(merkle, "_LEVELS", 1)
    monkeypatch.setattr(merkle, "_BLOCK", 16)
    rows = [(i, "large" if i % 3 else f"s{i % 60:02}", "en", i, f"text {i}", "", 0) for i in range(900)]
    got = found(spark, rows)
    assert sorted(r[:5] for r in got) == sorted(by_hand(rows))
    assert all(r[5] == r[3] for r in got)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = [(i, "a", "en", 5, f"Text {i}", "", 0) for i in range(40)]
    changed = merkle.row_digest([F.lower("text") if f == "text" else F.col(f) for f in merkle.FIELDS])
    manifest = merkle.merkle_manifest(spark.createDataFrame(rows, SCHEMA), claimed=F.when(F.col("doc_id") < 7, changed).otherwise(merkle.row_digest([F.col(f) for f in merkle.FIELDS])))
    sound = manifest.select("doc_id", (merkle.folded_root(F.col("claimed"), F.col("path")) == F.col("root")).alias("sound")).collect()
    assert {r.doc_id for r in sound if not r.sound} == set(range(7))


def test_empty_table(spark):
    assert merkle.merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
