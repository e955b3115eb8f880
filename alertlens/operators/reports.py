"""Data-quality and monitoring reports: validity, staleness, load audits, backfill and SOC overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validity_counts(dataset: str, flags: DataFrame, valid_col: str) -> DataFrame:
    """One row: dataset name, total rows and valid rows."""
    return flags.agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(F.col(valid_col)).alias("n_valid")
    ).select(F.lit(dataset).alias("dataset"), "n_total", "n_valid")


def validity_report(counts: DataFrame) -> DataFrame:
    """Valid share (percent, rounded half up to 2 decimals) and its monitoring level."""
    pct = F.when(
        F.col("n_total") > 0,
        F.round((F.col("n_valid") * F.lit(100)).cast("decimal(38,6)") / F.col("n_total"), 2).cast("double"),
    )
    level = (
        F.when(F.col("pct_valid") > 95, F.lit("info"))
        .when(F.col("pct_valid") > 50, F.lit("warning"))
        .otherwise(F.lit("critical"))
    )
    return (
        counts.select("dataset", F.col("n_total").cast("bigint"), F.col("n_valid").cast("bigint"), pct.alias("pct_valid"))
        .withColumn("level", level)
    )


def staleness(dataset: str, dated: DataFrame, as_of: str) -> DataFrame:
    """Newest date of a dataset and its age in whole days and remaining hours at ``as_of``."""
    newest = dated.agg(F.max("date").alias("newest"))
    age_us = F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros(F.col("newest"))
    days = F.floor(age_us / F.lit(86_400_000_000))
    hours = F.floor((age_us - days * F.lit(86_400_000_000)) / F.lit(3_600_000_000))
    return newest.select(
        F.lit(dataset).alias("dataset"), "newest", days.cast("bigint").alias("age_days"), hours.cast("bigint").alias("age_hours")
    )


def load_audit(before: dict, after: dict, kept: DataFrame) -> DataFrame:
    """One row comparing two loads.

    ``before``/``after`` map 'alerts', 'domains', 'ticketed' to one-row count
    frames; ``kept`` is a one-row frame with ``row_count_kept``.
    """
    row = None
    for key in ["alerts", "domains", "ticketed"]:
        pair = before[key].select(F.col("n").alias(f"{key}_before")).crossJoin(
            after[key].select(F.col("n").alias(f"{key}_after"))
        )
        row = pair if row is None else row.crossJoin(pair)
    row = row.crossJoin(kept)
    return row.select(
        "alerts_before", "alerts_after", (F.col("alerts_after") - F.col("alerts_before")).alias("alerts_added"),
        "domains_before", "domains_after", (F.col("domains_after") - F.col("domains_before")).alias("domains_added"),
        "ticketed_before", "ticketed_after", (F.col("ticketed_after") - F.col("ticketed_before")).alias("ticketed_added"),
        "row_count_kept",
    )


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def ticket_join_keeps_rows(names: DataFrame, ticket_lists: DataFrame) -> DataFrame:
    """Whether attaching ticket lists by name keeps the domain row count."""
    before = names.agg(F.count(F.lit(1)).alias("_a"))
    after = names.join(ticket_lists, "name", "left").agg(F.count(F.lit(1)).alias("_b"))
    return before.crossJoin(after).select((F.col("_a") == F.col("_b")).alias("row_count_kept"))


def pending_backfill(alerts: DataFrame, domain_table: DataFrame, done: bool = False) -> DataFrame:
    """Stored rows still missing a derived field (or, with ``done``, those complete)."""
    a_missing = F.col("date").isNull()
    d_missing = F.col("domain").isNull() | F.col("tld").isNull()
    a = alerts.select(
        F.lit("alerts").alias("dataset"), F.col("sha").alias("row_key"),
        F.when(a_missing, F.lit("date")).alias("missing"), a_missing.alias("_m"),
    )
    d = domain_table.select(
        F.lit("domains").alias("dataset"), F.col("name").alias("row_key"),
        F.when(d_missing, F.lit("domain_parts")).alias("missing"), d_missing.alias("_m"),
    )
    both = a.unionByName(d)
    return both.where(~F.col("_m") if done else F.col("_m")).drop("_m")


def soc_alert_overview(socs: DataFrame, valid_alerts: DataFrame, domain_alerts_df: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per (centre, customer): valid alerts, alerted domains and ticketed domains.

    Counts are aggregated per customer before any join, so a customer with a
    large share of alerts costs one row after the map-side partial aggregate.
    """
    pairs = (
        socs.where(F.col("soc").isNotNull())
        .select("soc", F.explode(F.array_distinct("customers")).alias("customer"))
        .where(F.col("customer").isNotNull())
        .distinct()
    )
    n_alerts = valid_alerts.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_alerts")
    )
    cust_names = domain_alerts_df.where(F.col("customer").isNotNull()).select("customer", "name").distinct()
    labels = labelled.select("name", "ticket_label")
    per_cust = cust_names.join(labels, "name", "left").groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_domains"),
        F.count_if(F.col("ticket_label") == 1).alias("n_ticketed"),
    )
    counts = n_alerts.join(per_cust, "customer", "full_outer")
    return pairs.join(counts, "customer", "left").select(
        "soc",
        "customer",
        F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
        F.coalesce("n_domains", F.lit(0)).cast("bigint").alias("n_domains"),
        F.coalesce("n_ticketed", F.lit(0)).cast("bigint").alias("n_ticketed"),
    )
