import datetime as dt
import itertools
import json

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors
from alertlens.operators import enrichment as enr
from alertlens.operators import features as fe
from alertlens.operators import frames
from alertlens.operators import model as mdl
from alertlens.operators import model_inputs as mi

FIRST = dt.datetime(2024, 3, 1)


def _items(spark, rows):
    data = [(n, r, s, c, json.dumps(a)) for n, r, s, c, a in rows]
    df = spark.createDataFrame(data, "name string, relation string, slot int, clock timestamp, a string")
    return df.selectExpr("name", "relation", "slot", "clock", "parse_json(a) as attributes")


def test_point_in_time(spark):
    before, at, after = FIRST - dt.timedelta(days=1), FIRST, FIRST + dt.timedelta(days=1)
    items = _items(spark, [("d", "urls", 0, before, {}), ("d", "urls", 1, at, {}), ("d", "urls", 2, after, {})])
    first = spark.createDataFrame([("d", FIRST)], "name string, alert_first_date timestamp")
    assert [r["slot"] for r in enr.point_in_time_items(items, first).collect()] == [0]
    undated = items.unionByName(_items(spark, [("d", "urls", 3, None, {})]))
    assert sorted(r["slot"] for r in enr.point_in_time_items(undated, first).collect()) == [0, 1, 2, 3]
    assert sorted(r["slot"] for r in enr.point_in_time_items(undated, first, "drop_item").collect()) == [0]


def test_relation_stats_values(spark):
    rows = [
        ("d", "urls", i, None, {"reputation": v}) for i, v in enumerate([2, 4, None])
    ] + [("e", "urls", 0, None, {"reputation": "7"})]
    items = _items(spark, rows)
    domains = spark.createDataFrame([("d",), ("e",), ("f",)], "name string")
    got = {(r["name"], r["feature"]): (r["n"], r["mean"], r["std"]) for r in fe.relation_stats(items, domains).collect()}
    n, mean, std = got[("d", "vt_stats.urls.reputation")]
    assert (n, mean) == (2, 3.0) and abs(std - 1.414214) < 1e-6
    assert got[("e", "vt_stats.urls.reputation")] == (0, None, None)
    assert got[("f", "vt_stats.siblings.last_analysis_stats.harmless")] == (0, None, None)
    assert len(got) == 3 * len(fe.stat_features())


def test_sparse_and_constant_columns(spark):
    stats = spark.createDataFrame(
        [("d%d" % i, "a", None if i < 8 else 1.0) for i in range(10)] + [("d%d" % i, "b", None if i < 9 else 1.0) for i in range(10)],
        "name string, feature string, mean double",
    )
    got = {r["feature"]: r["kept"] for r in fe.drop_sparse_columns(stats).collect()}
    assert got == {"a": True, "b": False}
    tokens = spark.createDataFrame([("x", "tld", "com"), ("y", "tld", "com"), ("x", "domain_registrar", "r1"), ("y", "domain_registrar", "r2")], "name string, group string, value string")
    got = {r["feature_group"]: (r["n_values"], r["kept"]) for r in fe.drop_constant_columns(tokens).collect()}
    assert got["tld"] == (1, False) and got["domain_registrar"] == (2, True) and got["historical_whois"] == (0, True)


def test_minmax(spark):
    v = spark.createDataFrame([("a", "f", 1.0), ("b", "f", 3.0), ("c", "f", None), ("a", "g", 5.0)], "name string, feature string, value double")
    b = fe.fit_minmax(v, ["feature"])
    got = {(r["name"], r["feature"]): r["scaled"] for r in fe.apply_minmax(v, b, ["feature"]).collect()}
    assert got == {("a", "f"): 0.0, ("b", "f"): 1.0, ("c", "f"): None, ("a", "g"): 0.0}


def _indicators(rows):
    names, vocab = sorted({n for n, _, _ in rows}), sorted({t for _, _, t in rows})
    x = np.zeros((len(names), len(vocab)))
    for n, _, t in rows:
        x[names.index(n), vocab.index(t)] = 1.0
    return x, vocab


def _assert_components(found, rows, k, error):
    x, vocab = _indicators(rows)
    expected = np.linalg.svd(x, full_matrices=False)[2]
    for c in range(k):
        ours = found[found.component == c].set_index("token").weight.reindex(vocab).to_numpy()
        assert ours[np.abs(ours).argmax()] > 0
        assert min(np.abs(ours - expected[c]).max(), np.abs(ours + expected[c]).max()) < error


def test_model_inputs_hold_the_listed_attributes_typed(spark):
    domain = {"creation_date": 5, "reputation": "none", "registrar": "R", "categories": {"a b": "x"}, "popularity_ranks": {"L": {"rank": 3, "timestamp": 9}}, "other": 1}
    own = spark.createDataFrame([("d", json.dumps(domain))], "name string, a string").selectExpr("name", "parse_json(a) as attributes")
    items = _items(spark, [
        ("d", "urls", 1, None, {"last_http_response_headers": {"content-type": "text/html", "x": 1}, "last_analysis_stats": {"malicious": 2}}),
        ("d", "urls", 0, None, {"reputation": 7, "url": "left out"}),
        ("d", "historical_whois", 0, None, {"whois_map": {"Creation Date": "2020"}}),
        ("e", "resolutions", 0, None, {"date": 4}),
    ])
    reports = {r.name: r.vt for r in mi.typed_reports(own, items).collect()}
    vt = reports["d"]
    assert (vt.domain.creation_date, vt.domain.reputation, vt.domain.registrar, vt.domain.categories) == (5, None, "R", {"a b": "x"})
    assert vt.domain.popularity_ranks["L"].rank == 3 and "other" not in vt.domain
    assert [u.reputation for u in vt.urls] == [7, None] and "url" not in vt.urls[0]
    assert vt.urls[1].last_http_response_headers["content-type"] == "text/html" and vt.urls[1].last_analysis_stats.malicious == 2
    assert vt.historical_whois[0].whois_map["Creation Date"] == "2020" and vt.siblings == []
    assert reports["e"].domain is None and reports["e"].resolutions[0].date == 4


def test_feature_names_are_sanitized_or_collide(spark):
    df = spark.createDataFrame([("a", "tld_[x]"), ("b", "tld_[x]"), ("b", "tld_y,z")], "name string, token string")
    assert sorted(map(tuple, frames.sanitize_column_names(df, "token").collect())) == [("a", "tld__x_"), ("b", "tld__x_"), ("b", "tld_y_z")]
    with pytest.raises(Exception, match="collide"):
        frames.sanitize_column_names(df.union(spark.createDataFrame([("c", "tld_<x,")], df.schema)), "token").count()


def _brute_shapley(tree, x, n_features):
    def value(subset):
        def walk(node):
            if tree["left"][node] < 0:
                return tree["value"][node]
            f = tree["feature"][node]
            if f in subset:
                nxt = tree["left"][node] if x[f] <= tree["threshold"][node] else tree["right"][node]
                return walk(nxt)
            l, r = tree["left"][node], tree["right"][node]
            return (tree["cover"][l] * walk(l) + tree["cover"][r] * walk(r)) / tree["cover"][node]
        return walk(0)

    phi = np.zeros(n_features)
    from math import factorial
    for i in range(n_features):
        others = [j for j in range(n_features) if j != i]
        for k in range(len(others) + 1):
            for sub in itertools.combinations(others, k):
                w = factorial(k) * factorial(n_features - k - 1) / factorial(n_features)
                phi[i] += w * (value(set(sub) | {i}) - value(set(sub)))
    return phi


def test_tree_shap_matches_brute_force_and_adds_up(spark, tmp_path):
    rnd = np.random.default_rng(0)
    rows = []
    for i in range(300):
        x = rnd.random(3)
        label = float(x[0] + 0.5 * x[1] > 0.8)
        rows.append((label, 1.0, Vectors.dense(x.tolist())))
    df = spark.createDataFrame(rows, ["label", "weight", "features"])
    model = mdl.train(df.withColumnRenamed("weight", "w"), 1.0, params={"maxIter": 4, "maxDepth": 3})
    path = str(tmp_path / "gbt")
    model.write().overwrite().save(path)
    trees, weights = mdl.load_trees(spark, path)
    xs = np.vstack([rnd.random((20, 3)), [[0.3, 0.7, 0.2]]])
    phi = np.zeros(xs.shape)
    for t, w in zip(trees, weights):
        part = np.zeros(xs.shape)
        mdl.tree_shap(mdl.leaf_games(t), xs, part, 1.0)
        assert np.allclose(part, [_brute_shapley(t, x, 3) for x in xs], atol=1e-9)
        phi += 2 * w * part
    base = sum(2 * w * mdl.expected_value(t) for t, w in zip(trees, weights))
    reloaded = GBTClassificationModel.load(path)
    for x, given in zip(xs, phi):
        assert abs(base + given.sum() - 2 * reloaded.predictRaw(Vectors.dense(x.tolist()))[1]) < 1e-9


def test_stratified_split_counts(spark):
    rows = [("d%03d" % i, int(i < 35)) for i in range(100)]
    lab = spark.createDataFrame(rows, "name string, ticket_label int")
    sp = mdl.stratified_split(lab, 0.2, 42)
    got = {(r["label"], r["split"]): r["count"] for r in sp.groupBy("label", "split").count().collect()}
    assert got[(1, "test")] == 7 and got[(0, "test")] == 13
    assert sorted(r["name"] for r in sp.collect()) == sorted(n for n, _ in rows)
    again = {r["name"]: r["split"] for r in mdl.stratified_split(lab, 0.2, 42).collect()}
    assert again == {r["name"]: r["split"] for r in sp.collect()}
    w = mdl.class_weights(spark.createDataFrame([("a", 0, "train")] * 80 + [("b", 1, "train")] * 20, "name string, label int, split string")).first()
    assert w["pos_weight"] == 4.0


def test_fitted_bounds_are_computed_once(spark):
    # Made-up features of two domains.
    stats = spark.sql("select name, 'vt_stats.urls.reputation' feature, 2L n, 1D mean, 0.5D std from values ('a'), ('b') as t(name)")
    numbers = spark.sql("select 'a' name, 'rank' feature, 3D value")
    deltas = spark.sql("select 'a' name, 'age' feature, 3D delta_days")
    tokens = spark.createDataFrame([("a", "tld", "com", "tld_com"), ("b", "tld", "org", "tld_org")], "name string, group string, value string, token string")
    state = mdl.fit_features(mdl.FeatureInputs(stats, deltas, tokens, numbers))
    assert all("Aggregate" not in state[k]._jdf.queryExecution().optimizedPlan().toString() for k in ("kept", "bounds"))
