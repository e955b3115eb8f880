"""Training split, feature state, boosted trees, scoring and Tree SHAP explanations.

The fitted feature state is a set of small tables (kept features,
vocabularies, SVD loadings, scaling bounds, feature order), saved as Parquet
beside the Spark ML model. Only the feature order and trees ever reach the driver.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.operators import features as fe
from alertlens.operators.components import fit_svd, svd_values
from alertlens.operators.ranking import positions_within
from alertlens.session import materialize, ship_package

MISSING = -1.0  # stands for a missing feature; below the scaled range [0, 1]

# Boosted-tree settings sized for this data; the learning rate, depth and
# round count are the knobs, with the positive class weighted by class balance.
TREE_PARAMS = {"maxIter": 60, "maxDepth": 5, "stepSize": 0.1, "minInstancesPerNode": 2, "subsamplingRate": 1.0}


# ---------------------------------------------------------------- split and weights


def stratified_split(labelled: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly round-half-up(test * n) domains of each label go to test, chosen by a seeded hash."""
    df = labelled.select(
        "name",
        F.col("ticket_label").cast("int").alias("label"),
        F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("name"))).alias("_h"),
    )
    ranked = positions_within(df, "label", ["_h", "name"], out="_pos")
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    n_test = F.round(F.col("_n").cast("decimal(20,0)") * F.lit(test).cast("decimal(10,6)"), 0)
    j = ranked.join(F.broadcast(counts), "label")
    return j.select(
        "name", "label", F.when(F.col("_pos") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def held_back(split: DataFrame, share: float = 0.15, seed: int = 42) -> DataFrame:
    """Mark a part of the training rows of each label, to tell when boosting should end.

    With too few rows of a label to spare any, none are marked.
    """
    train = split.where(F.col("split") == "train").withColumnRenamed("label", "ticket_label").drop("split")
    parts = stratified_split(train, share, seed + 1)
    return parts.select("name", (F.col("split") == "test").alias("held_back"))


def class_weights(split: DataFrame) -> DataFrame:
    """Class balance of the training rows and the positive weight n_neg / n_pos."""
    train = split.where(F.col("split") == "train")
    return train.agg(
        F.count_if(F.col("label") == 0).alias("n_neg"), F.count_if(F.col("label") == 1).alias("n_pos")
    ).select(
        "n_neg", "n_pos", F.when(F.col("n_pos") > 0, F.col("n_neg") / F.col("n_pos")).alias("pos_weight")
    )


# ---------------------------------------------------------------- feature inputs


class FeatureInputs:
    """The long per-domain inputs of the feature build, for one set of domains."""

    def __init__(self, stats: DataFrame, deltas: DataFrame, tokens: DataFrame, numbers: DataFrame):
        self.stats = stats  # (name, feature, n, mean, std)
        self.deltas = deltas  # (name, feature, delta_days)
        self.tokens = tokens  # (name, group, value, token)
        self.numbers = numbers  # (name, feature, value)

    def restrict(self, names: DataFrame) -> "FeatureInputs":
        return FeatureInputs(
            self.stats.join(names, "name", "left_semi"),
            self.deltas.join(names, "name", "left_semi"),
            self.tokens.join(names, "name", "left_semi"),
            self.numbers.join(names, "name", "left_semi"),
        )


def numeric_values(inputs: FeatureInputs, kept: DataFrame) -> DataFrame:
    """(name, fname, value) of kept statistics, domain date offsets and the numbers of the domain's own report."""
    stats = fe.stats_long(inputs.stats.join(kept.select("feature"), "feature", "left_semi")).select(
        "name", F.concat_ws(".", "feature", "stat").alias("fname"), "value"
    )
    deltas = inputs.deltas.select("name", F.col("feature").alias("fname"), F.col("delta_days").alias("value"))
    return stats.unionByName(deltas).unionByName(inputs.numbers.withColumnRenamed("feature", "fname"))


# ---------------------------------------------------------------- fit and transform


def fit_features(inputs: FeatureInputs, max_null: float = 0.8) -> dict[str, DataFrame]:
    """Fit the feature build on training domains. Returns the state tables."""
    sparse = fe.drop_sparse_columns(inputs.stats, max_null)
    kept = materialize(sparse.where("kept").select("feature"), "kept")
    constant = fe.drop_constant_columns(inputs.tokens)
    groups = [r["feature_group"] for r in constant.where("kept").collect()]
    loadings = fit_svd(inputs.tokens, groups)
    values = numeric_values(inputs, kept)
    bounds = materialize(fe.fit_minmax(values, ["fname"]), "bounds")
    svd_names = loadings.select(
        F.format_string("svd_%s_%d", F.col("group"), F.col("component")).alias("fname")
    ).distinct()
    names = bounds.select("fname").unionByName(svd_names).distinct()
    order = positions_within(names.withColumn("_k", F.lit(0)), "_k", ["fname"], out="idx").select(
        (F.col("idx") - 1).alias("idx"), "fname"
    )
    return {"kept": kept, "loadings": loadings, "bounds": bounds, "order": order}


def feature_values(state: dict[str, DataFrame], inputs: FeatureInputs) -> DataFrame:
    """``(name, fname, value)`` of all known features: statistics scaled with the training bounds, without clipping."""
    values = numeric_values(inputs, state["kept"])
    scaled = fe.apply_minmax(values, state["bounds"], ["fname"]).select("name", "fname", F.col("scaled").alias("value"))
    return scaled.unionByName(svd_values(inputs.tokens, state["loadings"])).where(F.col("value").isNotNull())


def features_as_json(state: dict[str, DataFrame], inputs: FeatureInputs) -> DataFrame:
    """``(name, x_domain)``: the trained features of each domain as a JSON object, for ``stored_features`` to read again."""
    known = feature_values(state, inputs).join(state["order"].select("fname"), "fname", "left_semi")
    return known.groupBy("name").agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("fname", "value")))).alias("x_domain"))


def transform_features(state: dict[str, DataFrame], inputs: FeatureInputs, domains: DataFrame) -> DataFrame:
    """Apply the fitted state: (name, features) with columns in the trained order.

    Missing features take ``MISSING``.
    """
    order = state["order"]
    n_features = order.count()
    indexed = feature_values(state, inputs).join(order, "fname")
    known = F.sort_array(F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"), "value")))
    per_name = indexed.groupBy("name").agg(known.alias("_known"))
    missing = lambda n: F.array_repeat(F.lit(MISSING), n.cast("int"))
    # Known values in order, each after as many missing ones as it skips.
    before = lambda i: F.when(i > 0, F.element_at("_known", F.greatest(i, F.lit(1)))["idx"]).otherwise(-1)
    upto_last = F.flatten(F.transform("_known", lambda x, i: F.concat(missing(x["idx"] - before(i) - 1), F.array(x["value"]))))
    dense = F.concat(upto_last, missing(F.lit(n_features) - F.size(upto_last)))
    base = domains.select("name").distinct().join(per_name, "name", "left")
    return base.select("name", array_to_vector(F.coalesce(dense, missing(F.lit(n_features)))).alias("features"))


def stored_features(names: list[str], stored: DataFrame) -> DataFrame:
    """Add ``features`` in the trained order ``names`` from ``x_domain``, a JSON object of scaled values by feature name.

    Features that it lacks or holds as null take ``MISSING``; unknown ones are ignored.
    """
    held = F.try_variant_get(F.try_parse_json("x_domain"), "$", "map<string, double>")
    value = lambda name: F.coalesce(F.try_element_at("_held", name), F.lit(MISSING))
    order = F.array(*[F.lit(name) for name in names])
    return stored.withColumn("_held", held).withColumn("features", array_to_vector(F.transform(order, value))).drop("_held")


def feature_names(state: dict[str, DataFrame]) -> list[str]:
    """The trained feature order (bounded by the feature count)."""
    return [r["fname"] for r in state["order"].orderBy("idx").collect()]


def save_state(state: dict[str, DataFrame], path: str) -> None:
    for key, df in state.items():
        df.write.mode("overwrite").parquet(f"{path}/{key}")


def load_state(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {key: spark.read.parquet(f"{path}/{key}") for key in ["kept", "loadings", "bounds", "order"]}


# ---------------------------------------------------------------- train, score


def train(featured: DataFrame, pos_weight: float, seed: int = 42, params: dict | None = None) -> GBTClassificationModel:
    """Boosted trees with logistic loss; positive rows weighted by ``pos_weight``.

    If there is a column ``held_back``, its true rows first judge a model of the others:
    boosting all rows then ends after the round that gave these the lowest loss.
    """
    p = dict(TREE_PARAMS)
    p.update(params or {})
    data = featured.withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0))
    ).withColumn("label", F.col("label").cast("double"))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=seed, **p)
    if "held_back" in data.columns:
        losses = gbt.fit(data.where("not held_back")).evaluateEachIteration(data.where("held_back"))
        gbt = gbt.setMaxIter(int(np.argmin(losses)) + 1)
    return gbt.fit(data)


def score(model: GBTClassificationModel, featured: DataFrame) -> DataFrame:
    """Probability of a ticket per row."""
    out = model.transform(featured)
    return out.withColumn("score", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


# ---------------------------------------------------------------- Tree SHAP


def load_trees(spark: SparkSession, model_path: str) -> tuple[list[dict], list[float]]:
    """Node arrays of each saved tree (bounded by the model size) and the tree weights."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", F.col("nodeData.impurityStats")[0].alias("cover"),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
    ).toPandas()
    weights = spark.read.parquet(f"{model_path}/treesMetadata").orderBy(F.col("_1")).toPandas()["_3"].tolist()
    trees = []
    for tid in sorted(nodes["treeID"].unique()):
        t = nodes[nodes["treeID"] == tid].sort_values("id")
        n = int(t["id"].max()) + 1
        tree = {k: np.zeros(n) for k in ["value", "cover", "threshold"]}
        tree["left"] = np.full(n, -1, dtype=int)
        tree["right"] = np.full(n, -1, dtype=int)
        tree["feature"] = np.full(n, -1, dtype=int)
        for r in t.itertuples():
            tree["value"][r.id] = r.prediction
            tree["cover"][r.id] = r.cover
            tree["left"][r.id] = r.leftChild
            tree["right"][r.id] = r.rightChild
            tree["feature"][r.id] = r.featureIndex
            tree["threshold"][r.id] = r.thr[0] if len(r.thr) else 0.0
        trees.append(tree)
    return trees, weights


def leaf_games(tree: dict) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """What each leaf gives to the features on its path, for every way a row can pass them.

    A row passes a feature if its value lies in the leaf's range of it. For each
    leaf this returns the features, the ends of their ranges (above the first, up
    to the second), and a table with one row per combination of passed features
    (bit i for feature i) and one column per feature: its Shapley value, where a
    feature that isn't known is passed with the share of training rows that did.
    """
    out, todo = [], [(0, {})]
    while todo:
        node, path = todo.pop()
        left, right, cover = tree["left"][node], tree["right"][node], tree["cover"]
        if left >= 0:
            feature, threshold = int(tree["feature"][node]), tree["threshold"][node]
            low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
            todo.append((left, {**path, feature: (low, min(high, threshold), share * cover[left] / cover[node])}))
            todo.append((right, {**path, feature: (max(low, threshold), high, share * cover[right] / cover[node])}))
        elif path:
            m = len(path)
            low, high, share = np.array(list(path.values())).T
            passed = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
            orders = np.array([math.factorial(k) * math.factorial(m - 1 - k) / math.factorial(m) for k in range(m)])
            table = np.empty((1 << m, m))
            for i in range(m):
                # Coefficient k sums over all sets of k other features that are known.
                known = np.zeros((1 << m, m))
                known[:, 0] = 1
                for j in range(m):
                    if j != i:
                        more = known * passed[:, j, None]
                        known *= share[j]
                        known[:, 1:] += more[:, :-1]
                table[:, i] = (known @ orders) * (passed[:, i] - share[i]) * tree["value"][node]
            out.append((np.array(list(path)), low, high, table))
    return out


def tree_shap(games: list, xs: np.ndarray, phi: np.ndarray, scale: float) -> None:
    """Path-dependent Tree SHAP (Lundberg, Erion and Lee, 2018) for all rows together, added into ``phi``."""
    for features, low, high, table in games:
        values = xs[:, features]
        passed = ((values > low) & (values <= high)) @ (1 << np.arange(len(features)))
        phi[:, features] += scale * table[passed]


def expected_value(tree: dict) -> float:
    leaves = tree["left"] < 0
    return float((tree["value"][leaves] * tree["cover"][leaves]).sum() / tree["cover"][0])


def explain(featured: DataFrame, trees: list[dict], weights: list[float], names: list[str]) -> DataFrame:
    """Per-feature contributions to each row's log-odds, as long rows.

    Trees and names are broadcast (their size is the model's, not the
    data's); rows are explained in Arrow batches on the executors. Each row
    also gets the base value as feature '(base)'. Contributions plus the
    base value equal the model's log-odds, ``2 * margin``.
    """
    ship_package(featured.sparkSession)
    sc = featured.sparkSession.sparkContext
    base = sum(2.0 * w * expected_value(t) for t, w in zip(trees, weights))
    shared = sc.broadcast(([leaf_games(t) for t in trees], [2.0 * w for w in weights], np.array([*names, "(base)"], dtype=object)))
    # Spread rows over all task slots.
    parts = max(int(featured.sparkSession.conf.get("spark.sql.shuffle.partitions")), sc.defaultParallelism)
    arr = featured.select("name", vector_to_array("features").alias("x")).repartition(parts, "name")

    def run(batches):
        games, scales, columns = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                pdf = batch.iloc[at : at + 1000]
                xs = np.vstack(pdf["x"].to_numpy()).astype(float)
                phi = np.zeros((len(pdf), len(columns)))
                for tree, scale in zip(games, scales):
                    tree_shap(tree, xs, phi, scale)
                phi[:, -1] = base
                given = phi != 0
                given[:, -1] = True
                row, column = np.nonzero(given)
                values = np.column_stack([xs, np.full(len(pdf), np.nan)])[row, column]
                yield pd.DataFrame({
                    "name": pdf["name"].to_numpy()[row], "feature": columns[column],
                    "value": pd.Series(values).astype("Float64"), "contribution": phi[row, column],
                })

    return arr.mapInPandas(run, "name string, feature string, value double, contribution double")


def state_summary(state: dict[str, DataFrame]) -> str:
    """A short JSON description of a fitted state."""
    return json.dumps({k: v.count() for k, v in state.items()})


def _predict_tree(tree: dict, xs: np.ndarray) -> np.ndarray:
    """Leaf values of a batch of rows, walking all rows down the tree together."""
    node = np.zeros(len(xs), dtype=int)
    while True:
        inner = tree["left"][node] >= 0
        if not inner.any():
            return tree["value"][node]
        idx = np.nonzero(inner)[0]
        f = tree["feature"][node[idx]]
        go_left = xs[idx, f] <= tree["threshold"][node[idx]]
        node[idx] = np.where(go_left, tree["left"][node[idx]], tree["right"][node[idx]])


def round_scores(featured: DataFrame, trees: list[dict], weights: list[float]) -> DataFrame:
    """Probability after each boosting round, per row: (name, split, label, round, score)."""
    ship_package(featured.sparkSession)
    sc = featured.sparkSession.sparkContext
    b = sc.broadcast((trees, weights))
    parts = max(int(featured.sparkSession.conf.get("spark.sql.shuffle.partitions")), sc.defaultParallelism)
    arr = featured.select("name", "split", "label", vector_to_array("features").alias("x")).repartition(parts, "name")

    def run(batches):
        tr, ws = b.value
        for pdf in batches:
            if pdf.empty:
                continue
            xs = np.vstack(pdf["x"].to_numpy())
            margin = np.zeros(len(pdf))
            parts = []
            for r, (t, w) in enumerate(zip(tr, ws), start=1):
                margin = margin + w * _predict_tree(t, xs)
                parts.append(pd.DataFrame({
                    "name": pdf["name"], "split": pdf["split"], "label": pdf["label"],
                    "round": r, "score": 1.0 / (1.0 + np.exp(-2.0 * margin)),
                }))
            yield pd.concat(parts, ignore_index=True)

    return arr.mapInPandas(run, "name string, split string, label int, round int, score double")
