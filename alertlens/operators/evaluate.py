"""Evaluation of a scored, labelled set: PR curve, best-F1 threshold, PR area,
confusion matrix, outcome buckets and verdicts.

Every function takes a table with ``label`` (0/1) and ``score``. Global
orderings use range partitioning plus per-partition offsets (see
``ranking.running_sums``), so no step runs on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.operators.ranking import running_sums, with_previous

VERDICT_MARGIN = 0.2


def pr_curve(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Precision, recall and F1 at each distinct score ``t`` (positive when score >= t), per key."""
    keys = keys or []
    per_score = scored.groupBy(*keys, F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )
    cum = running_sums(per_score, [F.col("threshold").desc()], ["pos", "neg"], keys=keys)
    total = scored.groupBy(*keys).agg(F.count_if(F.col("label") == 1).alias("_all_pos"))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    precision = tp / (tp + fp)
    recall = F.when(F.col("_all_pos") > 0, tp / F.col("_all_pos"))
    joined = cum.join(total, keys) if keys else cum.crossJoin(F.broadcast(total))
    out = joined.select(
        *keys,
        F.col("threshold").cast("double"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    denom = F.col("precision") + F.col("recall")
    return out.withColumn(
        "f1", F.when(denom > 0, 2 * F.col("precision") * F.col("recall") / denom).otherwise(F.lit(0.0))
    )


def best_f1_threshold(curve: DataFrame) -> DataFrame:
    """The curve row with the greatest F1; the smallest threshold wins a tie."""
    return curve.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1).select(
        "threshold", "precision", "recall", "f1"
    )


def feature_drift(values: DataFrame) -> DataFrame:
    """Compare each feature between old and new domains: how many values it has, how many lack, and how far they lie apart.

    ``values`` has ``feature, stat, value`` and ``is_new``. The distance is that of
    Kolmogorov and Smirnov: the greatest difference between the shares of values up
    to any number.
    """
    keys = ["feature", "stat"]
    n = lambda new, what: F.count_if((F.col("is_new") == new) & what)
    present, anything = F.col("value").isNotNull(), F.lit(True)
    totals = values.groupBy(*keys).agg(
        n(False, present).alias("n_old"), n(True, present).alias("n_new"), n(False, anything).alias("_old"), n(True, anything).alias("_new")
    )
    per_value = values.where(present).groupBy(*keys, "value").agg(n(False, anything).alias("old"), n(True, anything).alias("new"))
    shares = running_sums(per_value, ["value"], ["old", "new"], keys=keys).join(totals.where("n_old > 0 and n_new > 0"), keys)
    apart = shares.groupBy(*keys).agg(F.max(F.abs(F.col("cum_old") / F.col("n_old") - F.col("cum_new") / F.col("n_new"))).alias("distance"))
    lacking = lambda some, rows: F.when(F.col(rows) > 0, 1 - F.col(some) / F.col(rows))
    return totals.join(apart, keys, "left").select(
        *keys, "n_old", "n_new", lacking("n_old", "_old").alias("null_old"), lacking("n_new", "_new").alias("null_new"), "distance"
    )


def confusion_matrix(scored: DataFrame, t: float = 0.5) -> DataFrame:
    """Counts of hard predictions ``score > t`` against the labels."""
    pred = F.col("score") > F.lit(t)
    pos = F.col("label") == 1
    return scored.agg(
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(pred & pos).alias("tp"),
    )


def pr_auc(curve: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trapezoid area under the PR curve, per key.

    Points are the curve rows at or above the highest threshold reaching
    recall 1, plus the end point (recall 0, precision 1), ordered by recall
    (equivalently by descending threshold, the end point first).
    """
    keys = keys or []
    cut = curve.groupBy(*keys).agg(
        F.max(F.when(F.col("recall") == 1, F.col("threshold"))).alias("_cut"),
        F.max(F.col("recall").isNotNull()).alias("_has"),
    )
    joined = curve.join(cut, keys) if keys else curve.crossJoin(F.broadcast(cut))
    pts = joined.where(F.col("_cut").isNull() | (F.col("threshold") >= F.col("_cut"))).select(
        *keys, "threshold", "recall", "precision"
    )
    end = cut.select(*keys, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision"))
    allp = pts.unionByName(end).where(F.col("recall").isNotNull())
    prev = with_previous(allp, [F.col("threshold").desc()], -F.col("threshold"), ["recall", "precision"], keys=keys)
    area = (F.col("recall") - F.col("prev_recall")) * (F.col("precision") + F.col("prev_precision")) / 2
    total = prev.groupBy(*keys).agg(F.sum(area).alias("_area"))
    out = cut.join(total, keys, "left") if keys else cut.crossJoin(total)
    return out.select(*keys, F.when(F.col("_has"), F.coalesce(F.col("_area"), F.lit(0.0))).alias("pr_auc"))


def outcome_buckets(scored: DataFrame, t_col: F.Column) -> DataFrame:
    """TP, FP, FN or TN per row at threshold ``t_col`` (score >= t is positive)."""
    pred = F.col("score") >= t_col
    pos = F.col("label") == 1
    bucket = (
        F.when(pred & pos, F.lit("TP")).when(pred & ~pos, F.lit("FP")).when(~pred & pos, F.lit("FN")).otherwise(F.lit("TN"))
    )
    return scored.withColumn("bucket", bucket)


def log_odds(p: F.Column) -> F.Column:
    """ln(p / (1 - p)) rounded half away from zero to 4 decimals; NULL at 0 and 1."""
    return F.when((p > 0) & (p < 1), F.round(F.log(p / (F.lit(1.0) - p)), 4))


def verdicts(scored: DataFrame, t_col: F.Column, margin: float = VERDICT_MARGIN) -> DataFrame:
    """'Malicious' when score > t, 'Not Sure' when score + margin > t, else 'Benign'."""
    s = F.col("score")
    verdict = (
        F.when(s > t_col, F.lit("Malicious")).when(s + F.lit(margin) > t_col, F.lit("Not Sure")).otherwise(F.lit("Benign"))
    )
    return scored.select(
        "*", verdict.alias("verdict"), log_odds(s).alias("log_odds"), log_odds(t_col).alias("threshold_log_odds")
    )
