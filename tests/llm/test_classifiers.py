"""Labels and texts here are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from alertlens.llm import recurrent, toxicity
from alertlens.llm.quality import FEATURES, fit_preferences, score_quality
from alertlens.llm.toxicity import fit_toxicity, score_toxicity


def separation(scores, labels):
    """The chance that a document with label 1 scores above one with label 0."""
    pairs = [(s > t) + (s == t) / 2 for s, a in zip(scores, labels) for t, b in zip(scores, labels) if a > b]
    return sum(pairs) / len(pairs)


def documents(kind, n=900):
    rnd = random.Random(8)
    rows = []
    for i in range(n):
        words = ["".join(rnd.choice("aeioustrnl") for _ in range(rnd.randrange(2, 8))) for _ in range(rnd.randrange(30, 200))]
        label = int(rnd.random() < 0.3)
        if kind == "toxic" and label:
            for _ in range(3):  # one stem with many endings
                words[rnd.randrange(len(words))] = "Vexgu" + "".join(rnd.choice("aeiou") for _ in range(3))
        if kind == "quality" and not label:
            words = [x.upper() + "!!" for x in words] if i % 2 else [x for x in words[:20] for _ in range(5)]
        rows.append((i, " ".join(words), label))
    return rows


def odd_rows():
    return [(-1, None, None), (-2, "", None), (-3, "?! 1", None), (-4, "word " * 40000, None), (None, "no id", None), (5, "again", None)]


def held_out(spark, kind, score):
    rows = documents(kind)
    df = spark.createDataFrame([(*r, 0.5) for r in rows + odd_rows()], "doc_id long, text string, label int, score double")
    labels = df.where("label is not null and doc_id % 3 != 0").select("doc_id", F.col("label").alias(kind))
    found = score(df.drop("label"), labels).collect()
    assert len(found) == len(rows) + len(odd_rows()) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.score for r in found if r.doc_id != 5}
    test = [(by_id[i], y) for i, _, y in rows if i % 3 == 0]
    assert separation(*zip(*test)) > 0.95
    assert score(df.limit(0), labels.limit(0)).count() == 0
    return test


def test_toxicity_of_held_out_documents_with_unseen_forms(spark):
    test = held_out(spark, "toxic", lambda docs, labels: score_toxicity(docs, fit_toxicity(docs, labels)))
    assert np.mean([(s >= 0.3) == y for s, y in test]) > 0.9


def test_quality_of_held_out_documents(spark):
    test = held_out(spark, "quality", score_quality)
    assert np.mean([(s >= 0.5) == y for s, y in test]) > 0.9


def test_quality_learns_from_every_labelled_document(spark):
    # Invented features: only the last of 60,000 documents has the second one, and only it differs in label.
    one = lambda at: "array(" + ", ".join([f"cast({x} as double)" for x in at] + ["0D"] * (len(FEATURES) - 2)) + ")"
    known = spark.range(60_000).selectExpr(
        "id as doc_id", f"if(id = 59999, {one(['id % 7', '5'])}, {one(['id % 7', '0'])}) as features", "int(id = 59999) as label"
    )
    weights, threshold = fit_preferences(known)
    scores = [n * weights[0] for n in range(7)]
    assert weights[1] > 0 and 59999 % 7 * weights[0] + 5 * weights[1] > max(scores)
    assert max(scores) - 1e-9 <= threshold


def test_gradients_match_small_steps():
    rng = np.random.default_rng(1)
    p = {k: v.astype(np.float64) for k, v in recurrent.new_parameters(3, 4).items()}
    x, there, labels = rng.normal(size=(7, 5, 3)), rng.random((7, 5)) < 0.8, np.array([0, 1, 1, 0, 1.0])
    _, found = recurrent.gradients(p, x, there, labels)
    for name, values in p.items():
        at = tuple(rng.integers(0, s) for s in values.shape)
        value, losses = values[at], []
        for step in (1e-3, -1e-3):
            values[at] = value + step
            losses.append(recurrent.gradients(p, x, there, labels)[0])
        values[at] = value
        assert abs((losses[0] - losses[1]) / 2e-3 - found[name][at]) < 1e-4


def test_open_windows_are_scored_at_every_start():
    first = np.array([0, 200, 230, 330])
    starts, doc = toxicity._window_starts(first)
    every, of = toxicity._window_starts(first, 1)
    # All windows of the third text are near one that was scored; the second text has a single window.
    more, more_of = toxicity._starts_around(starts[doc > 0], doc[doc > 0], first)
    assert set(more_of) == {2}
    assert set(every[of == 2]) <= set(more) | set(starts) and not set(more) & set(starts)


def test_training_documents_are_bounded_in_bytes(spark):
    docs = spark.createDataFrame([(i, "word " * 100) for i in range(2000)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "0 as toxic")
    seen = []
    original, toxicity.ToxicityModel = toxicity.ToxicityModel, lambda texts, labels: seen.append(len(texts))
    try:
        fit_toxicity(docs, labels, size=250_000)
    finally:
        toxicity.ToxicityModel = original
    assert 350 < seen[0] < 650
