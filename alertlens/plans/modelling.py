"""Feature, training, scoring and explanation jobs. Each takes ``(spark, data_dir)``.

Training writes a model folder under the shared folder (model, fitted
feature state, test membership, test metrics); later jobs in the same
session reuse the folder for the same inputs instead of retraining.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlens.operators import analyst as an
from alertlens.operators import components as comp
from alertlens.operators import domains as dom
from alertlens.operators import enrichment as enr
from alertlens.operators import evaluate as ev
from alertlens.operators import features as fe
from alertlens.operators import frames
from alertlens.operators import model as mdl
from alertlens.operators import model_inputs as mi
from alertlens.plans import inputs
from alertlens.sources.raw import landed_version, read_table
from alertlens.sources.reputation import RELATIONS
from alertlens.session import materialize, scratch_path

SEED = 42
#: Boosting rounds of the monthly models, which have few rows to spare for choosing them.
WALK_ROUNDS = 15

# Feature categories of the explanation chart, in match order: the first
# (substring, category) pair whose substring a feature name contains wins.
CONTRIBUTION_CATEGORIES = [
    ("svd_domain_registrar", "registrar"),
    ("svd_historical_whois", "historical whois"),
    ("svd_domain_categories", "domain category"),
    ("svd_tld_", "top-level-domain"),
    ("svd_url_header_content", "url header content"),
    ("vt.domain", "domain"),
] + [(f"vt_stats.{relation}", relation) for relation in RELATIONS]


# ---------------------------------------------------------------- feature inputs


def ok_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled domains with a first alert and an 'ok' reputation report."""
    ok = inputs.enrichment_status(spark, data_dir).where(F.col("status") == "ok").select("name")
    return inputs.labelled(spark, data_dir).where(F.col("alert_first_date").isNotNull()).join(ok, "name", "left_semi")


def stats_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lab = inputs.labelled(spark, data_dir).where(F.col("alert_first_date").isNotNull())
    pit = inputs.point_in_time(spark, data_dir)
    return (
        inputs.staged(spark, data_dir, "relation_stats", lambda: fe.relation_stats(pit, lab)),
        inputs.staged(spark, data_dir, "relation_time_stats", lambda: fe.relation_time_stats(pit, lab)),
    )


def feature_inputs(spark: SparkSession, data_dir: str) -> mdl.FeatureInputs:
    stats, time_stats = stats_inputs(spark, data_dir)
    ok = ok_domains(spark, data_dir)
    attrs = enr.domain_reply_attributes(inputs.replies(spark, data_dir)).join(ok.select("name"), "name", "left_semi")
    deltas = fe.time_deltas(attrs, ok)
    tokens = inputs.staged(
        spark, data_dir, "tokens", lambda: fe.one_hot_tokens(attrs, inputs.domain_parts(spark, data_dir), inputs.point_in_time(spark, data_dir), ok)
    )
    numbers = inputs.staged(spark, data_dir, "report_numbers", lambda: fe.domain_report_numbers(attrs))
    return mdl.FeatureInputs(stats.unionByName(time_stats), deltas, tokens, numbers)


def feature_drift(spark: SparkSession, data_dir: str, since: str = "2024-06-01 00:00:00") -> DataFrame:
    """How far each feature of domains first alerted ``since`` lies from that of earlier ones."""
    fin = feature_inputs(spark, data_dir)
    single = fin.deltas.withColumnRenamed("delta_days", "value").unionByName(fin.numbers).withColumn("stat", F.lit("value"))
    values = fe.stats_long(fin.stats).unionByName(single).withColumn("value", F.round("value", 6))
    is_new = (F.col("alert_first_date") >= F.to_timestamp(F.lit(since))).alias("is_new")
    return ev.feature_drift(values.join(inputs.labelled(spark, data_dir).select("name", is_new).where("is_new is not null"), "name"))


def walk_forward_evaluation(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Train on the domains first alerted before each month, with what was known then, and test on those of the month."""
    month = F.date_format("alert_first_date", "yyyy-MM").alias("month")
    ticketed = dom.distinct_tickets(inputs.domain_tickets(spark, data_dir)).groupBy("name").agg(F.min("date").alias("ticketed_at"))
    known = inputs.labelled(spark, data_dir).where("alert_first_date is not null").select("name", "ticket_label", month).join(ticketed, "name", "left")
    known = materialize(known, "first-months")
    months = sorted(r["month"] for r in known.select("month").distinct().collect())[1:]  # one model for each
    fin, counts, scored = feature_inputs(spark, data_dir), [], []
    for m in months:
        before = F.coalesce(F.col("ticketed_at") < F.to_timestamp(F.lit(f"{m}-01 00:00:00")), F.lit(False))
        is_test = F.col("month") == m
        label = F.when(is_test, F.col("ticket_label")).otherwise(before.cast("int"))
        rows = known.where(F.col("month") <= m).select("name", label.alias("label"), F.when(is_test, "test").otherwise("train").alias("split"))
        n = lambda split, label: F.count_if((F.col("split") == split) & (F.col("label") >= label))
        count = rows.agg(n("train", 0), n("train", 1), n("test", 0), n("test", 1)).first()
        counts.append((m, *count))
        if 0 < count[1] < count[0] and count[3]:
            part = fin.restrict(rows.where("split = 'train'").select("name"))
            state = {k: materialize(v, f"state-{k}") for k, v in mdl.fit_features(part).items()}
            featured = materialize(mdl.transform_features(state, fin, rows).join(rows, "name"), "featured")
            model = mdl.train(featured.where("split = 'train'"), (count[0] - count[1]) / count[1], seed, {"maxIter": WALK_ROUNDS})
            scored.append(mdl.score(model, featured.where("split = 'test'")).select(F.lit(m).alias("month"), "label", "score"))
    found = spark.createDataFrame(counts, "month string, n_train bigint, train_positives bigint, n_test bigint, test_positives bigint")
    if not scored:
        return found.withColumn("pr_auc", F.lit(None).cast("double"))
    curve = ev.pr_curve(materialize(reduce(DataFrame.union, scored), "scored"), keys=["month"])
    return found.join(ev.pr_auc(curve, keys=["month"]), "month", "left")


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operations centre's domains without a ticket, the most suspicious first."""
    return an.triage_queue(read_table(spark, data_dir, "socs"), inputs.domain_alerts(spark, data_dir), inputs.labelled(spark, data_dir), score_domains(spark, data_dir))


def relation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_inputs(spark, data_dir)[0]


def relation_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_inputs(spark, data_dir)[1]


def time_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = ok_domains(spark, data_dir)
    attrs = enr.domain_reply_attributes(inputs.replies(spark, data_dir)).join(ok.select("name"), "name", "left_semi")
    return fe.time_deltas(attrs, ok)


def domain_report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine votes, reputation and popularity ranks of each domain's own report."""
    return feature_inputs(spark, data_dir).numbers


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_inputs(spark, data_dir).tokens.select("name", "token", F.lit(1).alias("indicator"))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    stats, time_stats = stats_inputs(spark, data_dir)
    return fe.drop_sparse_columns(stats.unionByName(time_stats))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.drop_constant_columns(feature_inputs(spark, data_dir).tokens)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    stats, time_stats = stats_inputs(spark, data_dir)
    values = fe.stats_long(stats.unionByName(time_stats))
    bounds = fe.fit_minmax(values, ["feature", "stat"])
    return fe.apply_minmax(values, bounds, ["feature", "stat"]).select("name", "feature", "stat", "value", "scaled")


def svd_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each domain's SVD components per one-hot group: (name, feature, value)."""
    fin = feature_inputs(spark, data_dir)
    groups = [r["feature_group"] for r in fe.drop_constant_columns(fin.tokens).where("kept").collect()]
    loadings = comp.fit_svd(fin.tokens, groups)
    return comp.svd_values(fin.tokens, loadings).withColumnRenamed("fname", "feature")


# ---------------------------------------------------------------- training


_TRAINED: dict[tuple, str] = {}


def split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return mdl.stratified_split(inputs.labelled(spark, data_dir), 0.2, seed)


def train_model(spark: SparkSession, data_dir: str, seed: int = SEED, path: str | None = None) -> str:
    """Fit features on training domains, train, and save everything to a model folder."""
    key = (spark.sparkContext.applicationId, data_dir, landed_version(spark, data_dir), seed)
    if path is None and key in _TRAINED:
        return _TRAINED[key]
    path = path or scratch_path(spark, "model")
    sp = split(spark, data_dir, seed)
    sp.write.mode("overwrite").parquet(f"{path}/split")
    sp = spark.read.parquet(f"{path}/split")
    weights = mdl.class_weights(sp).first()
    pos_weight = weights["pos_weight"] or 1.0
    fin = feature_inputs(spark, data_dir)
    train_names = sp.where(F.col("split") == "train").select("name")
    state = mdl.fit_features(fin.restrict(train_names))
    mdl.save_state(state, f"{path}/state")
    state = mdl.load_state(spark, f"{path}/state")
    featured = mdl.transform_features(state, fin, sp).join(sp, "name")
    featured.write.mode("overwrite").parquet(f"{path}/featured")
    featured = spark.read.parquet(f"{path}/featured")
    learnt = featured.where(F.col("split") == "train")
    parts = materialize(mdl.held_back(sp, seed=seed), "held-back")
    if not parts.where("held_back").isEmpty():
        learnt = learnt.join(parts, "name")
    model = mdl.train(learnt, pos_weight, seed)
    model.write().overwrite().save(f"{path}/model")
    scored = mdl.score(model, featured).select("name", "split", "label", "score")
    scored.write.mode("overwrite").parquet(f"{path}/scores")
    test = spark.read.parquet(f"{path}/scores").where(F.col("split") == "test")
    curve = ev.pr_curve(test)
    best = ev.best_f1_threshold(curve).first()
    metrics = {
        "pos_weight": pos_weight,
        "threshold": best["threshold"] if best else 0.5,
        "f1": best["f1"] if best else None,
        "pr_auc": ev.pr_auc(curve).first()["pr_auc"],
        "rounds": model.getNumTrees,
        "confusion": ev.confusion_matrix(test, 0.5).first().asDict(),
    }
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.mode("overwrite").json(f"{path}/metrics")
    _TRAINED[key] = path
    return path


def metrics(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.json(f"{path}/metrics").first()["metrics"])


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    path = train_model(spark, data_dir)
    return spark.read.parquet(f"{path}/scores").select("name", "split", F.col("label").cast("int"), "score")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.class_weights(split(spark, data_dir))


def fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted feature order: (idx, fname) of the trained model."""
    path = train_model(spark, data_dir)
    return spark.read.parquet(f"{path}/state/order")


def _featured_for(spark: SparkSession, data_dir: str, domains: DataFrame, path: str) -> DataFrame:
    state = mdl.load_state(spark, f"{path}/state")
    return mdl.transform_features(state, feature_inputs(spark, data_dir), domains)


def transform_features(spark: SparkSession, data_dir: str, names: DataFrame | None = None) -> DataFrame:
    """Features of every 'ok' domain of the domain table, or of those in ``names``, in the trained order."""
    path = train_model(spark, data_dir)
    domains = inputs.domain_table(spark, data_dir).join(
        inputs.enrichment_status(spark, data_dir).where(F.col("status") == "ok").select("name"), "name", "left_semi"
    )
    if names is not None:
        domains = domains.join(names, "name", "left_semi")
    return _featured_for(spark, data_dir, domains, path)


def score_domains(spark: SparkSession, data_dir: str, names: DataFrame | None = None) -> DataFrame:
    """Probability, verdict and log-odds of every 'ok' domain, or of those in ``names``, with the held-out best-F1 threshold.

    Scores of all domains go to the store's predictions, where they replace earlier ones.
    """
    scored = _scored(spark, train_model(spark, data_dir), transform_features(spark, data_dir, names))
    if names is not None:
        return scored

    def build() -> DataFrame:
        predictions = inputs.store(spark, data_dir).predictions
        predictions.upsert(scored.select("name", "score", "verdict", "log_odds", "threshold"))
        return predictions.read()

    return inputs.staged(spark, data_dir, "predictions", build, write=False)


def computed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained features of every domain with a usable report: ``(name, x_domain)``."""
    state = mdl.load_state(spark, f"{train_model(spark, data_dir)}/state")
    return inputs.staged(spark, data_dir, "computed_features", lambda: mdl.features_as_json(state, feature_inputs(spark, data_dir)))


def score_stored_features(spark: SparkSession, data_dir: str, stored: DataFrame, n_reasons: int = 3) -> DataFrame:
    """Add to each row of ``stored`` (one per ``analysis``) what the trained model makes of its features ``x_domain``.

    ``reasons`` are the features that moved the log-odds most, with what each added.
    """
    path = train_model(spark, data_dir)
    names = mdl.feature_names(mdl.load_state(spark, f"{path}/state"))
    featured = materialize(mdl.stored_features(names, stored).drop("x_domain"), "analyses")
    trees, weights = mdl.load_trees(spark, f"{path}/model")
    given = mdl.explain(featured.select(F.col("analysis").alias("name"), "features"), trees, weights, names).where("feature != '(base)'")
    strongest = F.sort_array(F.collect_list(F.struct(F.abs("contribution").alias("size"), "feature", "contribution")), asc=False)
    reasons = given.groupBy(F.col("name").alias("analysis")).agg(
        F.transform(F.slice(strongest, 1, n_reasons), lambda r: F.struct(r["feature"].alias("feature"), r["contribution"].alias("contribution"))).alias("reasons")
    )
    return _scored(spark, path, featured).join(reasons, "analysis", "left")


def _scored(spark: SparkSession, path: str, featured: DataFrame) -> DataFrame:
    model = GBTClassificationModel.load(f"{path}/model")
    t = float(metrics(spark, path)["threshold"])
    scored = ev.verdicts(mdl.score(model, featured), F.lit(t))
    return scored.drop("features", "threshold_log_odds").withColumn("threshold", F.lit(t))


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved model and state and check they score the training rows as trained."""
    path = train_model(spark, data_dir)
    model = GBTClassificationModel.load(f"{path}/model")
    sp = spark.read.parquet(f"{path}/split")
    again = mdl.score(model, _featured_for(spark, data_dir, sp, path)).select("name", F.col("score").alias("reloaded"))
    first = spark.read.parquet(f"{path}/scores")
    return first.join(again, "name").select(
        "name", "split", "score", "reloaded", (F.abs(F.col("score") - F.col("reloaded")) < 1e-9).alias("same")
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR area after each boosting round, on the training and test splits."""
    path = train_model(spark, data_dir)
    trees, weights = mdl.load_trees(spark, f"{path}/model")
    featured = spark.read.parquet(f"{path}/featured")
    per_round = mdl.round_scores(featured, trees, weights)
    curve = ev.pr_curve(per_round, keys=["split", "round"])
    return ev.pr_auc(curve, keys=["split", "round"]).orderBy("split", "round")


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature contributions to each labelled domain's log-odds, plus its base value."""
    path = train_model(spark, data_dir)
    trees, weights = mdl.load_trees(spark, f"{path}/model")
    names = mdl.feature_names(mdl.load_state(spark, f"{path}/state"))
    featured = spark.read.parquet(f"{path}/featured")
    return mdl.explain(featured, trees, weights, names)


def contribution_category(feature: F.Column) -> F.Column:
    out = feature
    for sub, cat in reversed(CONTRIBUTION_CATEGORIES):
        out = F.when(F.instr(feature, sub) > 0, F.lit(cat)).otherwise(out)
    return out


def contribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    contrib = explain_scores(spark, data_dir).where(F.col("feature") != "(base)")
    return contrib.groupBy("name", contribution_category(F.col("feature")).alias("category")).agg(
        F.sum("contribution").alias("contribution")
    )


def contribution_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of category contributions by ascending absolute size (at most 14 rows per domain)."""
    cats = contribution_by_category(spark, data_dir)
    w = Window.partitionBy("name").orderBy(F.abs("contribution"), "category").rowsBetween(Window.unboundedPreceding, 0)
    return cats.select("name", "category", "contribution", F.sum("contribution").over(w).alias("running"))


# ---------------------------------------------------------------- projections and wide frames


def project_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean domains with their top-level fields and the typed report attributes that the model reads.

    Items of a report are those known before the domain's first alert.
    """
    clean = inputs.clean(spark, data_dir).where("clean").select("name")
    table = inputs.domain_table(spark, data_dir).join(clean, "name", "left_semi")
    attributes = enr.domain_reply_attributes(inputs.replies(spark, data_dir))
    return mi.model_inputs(table, mi.typed_reports(attributes, inputs.point_in_time(spark, data_dir)))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.flatten_records(project_model_inputs(spark, data_dir))


def coerce_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.coerce_time_columns(flatten_records(spark, data_dir))


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot indicators of each domain, with feature names that any model library takes."""
    return frames.sanitize_column_names(one_hot(spark, data_dir), "token")


def align_to_training_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 'ok' domain's scaled feature values as a wide frame with exactly the trained columns."""
    from pyspark.sql import types as T

    path = train_model(spark, data_dir)
    state = mdl.load_state(spark, f"{path}/state")
    order = mdl.feature_names(state)
    fin = feature_inputs(spark, data_dir)
    values = mdl.numeric_values(fin, state["kept"])
    scaled = fe.apply_minmax(values, state["bounds"], ["fname"]).select("name", "fname", F.col("scaled").alias("value"))
    allv = scaled.unionByName(comp.svd_values(fin.tokens, state["loadings"]))
    present = sorted(r["fname"] for r in allv.select("fname").distinct().collect())
    wide = allv.groupBy("name").pivot("fname", present).agg(F.first("value"))
    schema = T.StructType([T.StructField("name", T.StringType())] + [T.StructField(n, T.DoubleType()) for n in order])
    return frames.align_to_training_schema(wide, schema)
