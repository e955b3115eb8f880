"""Enrichment state of domains, and point-in-time reputation items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.sources.reputation import attr_number, enrichment_requests

VOTE_VERDICTS = ["malicious", "harmless", "undetected"]


def point_in_time_items(items: DataFrame, first_alerts: DataFrame, on_missing: str = "keep_list") -> DataFrame:
    """Items known strictly before the domain's first alert.

    With ``keep_list`` a (name, relation) list holding any undated item is kept
    whole; ``drop_item`` drops undated items instead. The per-list flag is a
    window over one name and relation, which holds at most one reply's items.
    """
    if on_missing not in ("keep_list", "drop_item"):
        raise ValueError("on_missing must be 'keep_list' or 'drop_item'")
    dated = items.join(
        first_alerts.where(F.col("alert_first_date").isNotNull()).select("name", "alert_first_date"), "name", "inner"
    )
    before = F.col("clock") < F.col("alert_first_date")
    if on_missing == "drop_item":
        return dated.where(F.coalesce(before, F.lit(False)))
    w = Window.partitionBy("name", "relation")
    flagged = dated.withColumn("_undated_list", F.max(F.col("clock").isNull().cast("int")).over(w) == 1)
    return flagged.where(F.col("_undated_list") | F.coalesce(before, F.lit(False))).drop("_undated_list")


def clean_domains(domain_table: DataFrame, status: DataFrame) -> DataFrame:
    """``clean`` is true for an error-free, complete domain record."""
    s = status.select("name", F.col("status").alias("_st"), F.col("failed_relations").alias("_fr"))
    ok = (
        (F.col("_st") == "ok")
        & (F.col("_fr") == 0)
        & (F.col("host_class") == "valid")
        & F.col("alerts").isNotNull()
        & F.col("tickets").isNotNull()
        & F.col("tld").isNotNull()
        & F.col("domain").isNotNull()
    )
    return domain_table.join(s, "name", "left").select("name", F.coalesce(ok, F.lit(False)).alias("clean"))


def pending_enrichment(domain_table: DataFrame, status: DataFrame) -> DataFrame:
    """Valid names with no reply at all, or a quota error that may be retried."""
    s = status.select("name", F.col("status").alias("_st"))
    pending = (
        domain_table.where(F.col("host_class") == "valid")
        .join(s, "name", "left")
        .where(F.col("_st").isNull() | (F.col("_st") == "quota"))
    )
    return enrichment_requests(pending.select("name"))


def domain_reply_attributes(replies: DataFrame) -> DataFrame:
    """Attributes of each name's latest domain reply (``attributes`` variant)."""
    return replies.where(F.col("endpoint").isNull()).select(
        "name", F.variant_get(F.col("v"), "$.data.attributes", "variant").alias("attributes")
    )


def vote_shares(replies: DataFrame, status: DataFrame) -> DataFrame:
    """Malicious, harmless and undetected counts of each 'ok' report, and their shares."""
    ok = status.where(F.col("status") == "ok").select("name")
    attrs = domain_reply_attributes(replies).join(ok, "name", "left_semi")
    counts = attrs.select(
        "name", *[attr_number(f"last_analysis_stats.{v}").cast("bigint").alias(v) for v in VOTE_VERDICTS]
    )
    total = sum(F.coalesce(F.col(v), F.lit(0)) for v in VOTE_VERDICTS)
    long = counts.select(
        "name",
        total.alias("_total"),
        F.explode(F.array(*[F.struct(F.lit(v).alias("verdict"), F.col(v).alias("n")) for v in VOTE_VERDICTS])).alias("_v"),
    )
    return long.select(
        "name",
        "_v.verdict",
        "_v.n",
        F.when((F.col("_total") > 0) & F.col("_v.n").isNotNull(), F.col("_v.n") / F.col("_total")).alias("share"),
    )


def concat_tags(items: DataFrame) -> DataFrame:
    """All item tags of each name as one space-separated string.

    Ordered by relation, slot and position in the item's list. A name has at
    most eight lists of 25 items, so each group is bounded.
    """
    tags = F.try_variant_get(F.col("attributes"), "$.tags", "array<string>")
    per_item = items.select(
        "name", "relation", "slot", F.filter(F.coalesce(tags, F.array().cast("array<string>")), lambda t: t.isNotNull()).alias("_tags")
    )
    return per_item.groupBy("name").agg(
        F.array_join(
            F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("relation", "slot", "_tags"))), lambda s: s["_tags"])),
            " ",
        ).alias("tags")
    )

