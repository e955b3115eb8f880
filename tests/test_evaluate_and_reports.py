import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from alertlens.operators import evaluate as ev
from alertlens.operators import reports as rp
from alertlens.operators.domains import domain_freshness
from alertlens.operators.ranking import positions_within


def _brute_pr(rows):
    pos = sum(l for l, _ in rows)
    out = {}
    for t in sorted({s for _, s in rows}):
        tp = sum(1 for l, s in rows if s >= t and l == 1)
        fp = sum(1 for l, s in rows if s >= t and l == 0)
        p = tp / (tp + fp)
        r = tp / pos
        out[t] = (tp, fp, p, r, 0.0 if p + r == 0 else 2 * p * r / (p + r))
    return out


def _brute_auc(curve):
    ts = sorted(curve, reverse=True)
    cut = max(t for t in ts if curve[t][3] == 1)
    pts = [(0.0, 1.0)] + [(curve[t][3], curve[t][2]) for t in ts if t >= cut]
    return sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(pts, pts[1:]))


def test_pr_curve_and_auc_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, score double")
    curve = {r["threshold"]: (r["tp"], r["fp"], r["precision"], r["recall"], r["f1"]) for r in ev.pr_curve(df).collect()}
    brute = _brute_pr(rows)
    assert curve.keys() == brute.keys()
    for t in brute:
        assert curve[t][:2] == brute[t][:2]
        assert np.allclose(curve[t][2:], brute[t][2:])
    auc = ev.pr_auc(ev.pr_curve(df)).first()["pr_auc"]
    assert abs(auc - _brute_auc(brute)) < 1e-12
    best = ev.best_f1_threshold(ev.pr_curve(df)).first()
    top = max(brute.values(), key=lambda v: v[4])[4]
    assert abs(best["f1"] - top) < 1e-12
    assert best["threshold"] == min(t for t, v in brute.items() if abs(v[4] - top) < 1e-12)


def test_pr_curve_per_key_equals_global(spark):
    rnd = random.Random(3)
    rows = [(k, rnd.randint(0, 1), round(rnd.random(), 1)) for k in ("a", "b") for _ in range(80)]
    df = spark.createDataFrame(rows, "k string, label int, score double")
    keyed = {r["k"]: r["pr_auc"] for r in ev.pr_auc(ev.pr_curve(df, keys=["k"]), keys=["k"]).collect()}
    for k in ("a", "b"):
        one = ev.pr_auc(ev.pr_curve(df.where(F.col("k") == k))).first()["pr_auc"]
        assert abs(keyed[k] - one) < 1e-12


def test_verdicts_and_buckets(spark):
    df = spark.createDataFrame([(0.51, 1), (0.5, 0), (0.31, 1), (0.29, 0), (1.0, 1)], "score double, label int")
    got = {r["score"]: r for r in ev.verdicts(df, F.lit(0.5)).collect()}
    assert [got[s]["verdict"] for s in (0.51, 0.5, 0.31, 0.29)] == ["Malicious", "Not Sure", "Not Sure", "Benign"]
    assert got[0.5]["log_odds"] == 0.0 and got[1.0]["log_odds"] is None
    b = {r["score"]: r["bucket"] for r in ev.outcome_buckets(df, F.lit(0.5)).collect()}
    assert b[0.5] == "FP" and b[0.31] == "FN" and b[0.29] == "TN" and b[0.51] == "TP"
    cm = ev.confusion_matrix(df, 0.5).first()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (2, 0, 1, 2)


def test_validity_levels(spark):
    counts = spark.createDataFrame([("a", 100, 95), ("b", 100, 50), ("c", 0, 0), ("d", 3, 2)], "dataset string, n_total long, n_valid long")
    got = {r["dataset"]: (r["pct_valid"], r["level"]) for r in rp.validity_report(counts).collect()}
    assert got == {"a": (95.0, "warning"), "b": (50.0, "critical"), "c": (None, "critical"), "d": (66.67, "warning")}


def test_freshness(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("x", t), ("x", t + dt.timedelta(hours=71, minutes=59)), ("y", t), ("y", t + dt.timedelta(hours=72))]
    rows += [("z", t + dt.timedelta(seconds=i)) for i in range(11)]
    df = spark.createDataFrame(rows, "name string, date timestamp")
    got = {r["name"]: (r["hours_left"], r["alerts_left"], r["age"]) for r in domain_freshness(df).collect()}
    assert got == {"x": (1, 8, "fresh"), "y": (0, 8, "old"), "z": (72, 0, "fresh")}


def test_positions_split_a_hot_key(spark):
    rows = [("hot", i, f"s{i:05d}") for i in range(3000)] + [("cold", i, f"c{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "name string, d int, sha string")
    got = positions_within(df, "name", ["d", "sha"]).collect()
    hot = sorted((r["d"], r["position"]) for r in got if r["name"] == "hot")
    assert hot == [(i, i + 1) for i in range(3000)]


def test_staleness(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 29, 20, 0),), (None,)], "date timestamp")
    r = rp.staleness("alerts", df, "2024-07-31 00:00:00").first()
    assert (r["age_days"], r["age_hours"]) == (1, 4)
    later = spark.createDataFrame([(dt.datetime(2024, 8, 1, 1, 0),)], "date timestamp")
    r = rp.staleness("alerts", later, "2024-07-31 00:00:00").first()
    assert (r["age_days"], r["age_hours"]) == (-2, 23)
