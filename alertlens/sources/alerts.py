"""Alert export ingest: parse, quarantine, derive date and host list, keep one alert per sha."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions.expressions import (
    EXCLUDED_FILTERS,
    EXPORT_SEARCH_PHRASES,
    WATCHED_SIGNATURES,
    contains_any,
    epoch_seconds_to_ts,
    hosts_array,
    json_type,
    variant_string,
)

STRING_FIELDS = ["name", "customer", "filter", "dst", "dst_ip", "dest_host_uniq"]

ALERT_COLUMNS = [
    "sha", "name", "customer", "filter", "timestamp_type", "date", "dst", "dst_ip",
    "dest_host_uniq", "hosts_array", "error_type", "error_message", "indexed_at",
]


def parse_alert_exports(raw: DataFrame) -> DataFrame:
    """Parse every landed row. Adds ``reject_reason`` (NULL for a candidate alert)."""
    # Exploded, as filters on what is read from the text would parse it again, once for each mention.
    v = F.explode(F.array(F.try_parse_json("_raw")))
    fields = ["sha", *STRING_FIELDS]
    # All fields are found in one pass over the object; what isn't an object has none.
    held = F.try_variant_get("_v", "$", f"struct<{', '.join(f'{f}: variant' for f in [*fields, 'timestamp'])}>")
    found = raw.select("_raw", "_time", v.alias("_v")).select("_raw", "_time", F.col("_v").isNull().alias("_undecodable"), F.explode(F.array(held)).alias("_f"))
    ts = F.col("_f.timestamp")
    read = found.select(
        "*", *[variant_string(F.col(f"_f.{f}"), "$").alias(f) for f in fields],
        json_type(ts).alias("timestamp_type"), F.try_variant_get(ts, "$", "string").alias("_ts_text"),
    )
    ts_text = F.when(F.col("timestamp_type").isin("string", "double", "integer"), F.col("_ts_text"))
    out = read.select(
        "_raw",
        "_time",
        F.when(F.col("_undecodable"), F.lit("undecodable json"))
        .when(F.col("_f").isNull(), F.lit("not a json object"))
        .when(F.col("sha").isNull(), F.lit("no string sha"))
        .alias("reject_reason"),
        *fields,
        "timestamp_type",
        epoch_seconds_to_ts(ts_text).alias("date"),
    )
    no_date = F.col("date").isNull()
    return out.select(
        "*",
        hosts_array(F.col("dst"), F.col("dest_host_uniq")).alias("hosts_array"),
        F.when(no_date, F.lit("export")).alias("error_type"),
        F.when(no_date & F.col("timestamp_type").isin("missing", "null"), F.lit("timestamp not found"))
        .when(no_date, F.lit("timestamp not a number"))
        .alias("error_message"),
        F.col("_time").alias("indexed_at"),
    )


def quarantined_alerts(parsed: DataFrame) -> DataFrame:
    """Rows set aside, with the reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select("_raw", "_time", "reject_reason")


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep one row per key: the first in ``order``.

    ``row_number() == 1`` lets Spark limit each key map-side before the
    shuffle, so a key repeated many times costs one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def stored_alerts(parsed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One alert per sha: earliest ``_time``, then smallest ``_raw``."""
    cand = parsed.where(F.col("reject_reason").isNull())
    kept = first_per_key(cand, ["sha"], [F.col("_time"), F.col("_raw")])
    cols = ALERT_COLUMNS + (["_raw"] if keep_raw else [])
    return kept.select(*cols)


def load_alert_exports(raw: DataFrame) -> DataFrame:
    return stored_alerts(parse_alert_exports(raw))


def valid_alerts(alerts: DataFrame) -> DataFrame:
    """Flag each stored alert as meeting the alert schema, with the first failing check."""
    reason = (
        F.when(~F.col("timestamp_type").isin("string", "double"), F.lit("timestamp type"))
        .when(F.col("name").isNull() | F.col("sha").isNull(), F.lit("name"))
        .when(F.col("date").isNull(), F.lit("date"))
    )
    return alerts.select("*", reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def only_valid_alerts(alerts: DataFrame) -> DataFrame:
    return valid_alerts(alerts).where("valid").drop("valid", "reason")


def search_alerts(alerts_with_raw: DataFrame, phrases=None, name_phrases=None) -> DataFrame:
    """The alerts the triage export search returns."""
    phrases = phrases or EXPORT_SEARCH_PHRASES
    name_phrases = name_phrases or WATCHED_SIGNATURES
    cond = (
        contains_any(F.col("_raw"), phrases, ignore_case=True)
        & F.col("customer").isNotNull()
        & F.col("filter").isNotNull()
        & ~F.col("filter").isin(*EXCLUDED_FILTERS)
        & F.coalesce(contains_any(F.col("name"), name_phrases), F.lit(False))
    )
    return alerts_with_raw.where(cond).select("sha", "name", "customer", "filter", "date")


def month_end_slices(spark, start: str, end: str) -> DataFrame:
    """Slices of ``[start, end)`` between consecutive last-day-of-month midnights."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))).alias("d")
    )
    start_ts, end_ts = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    inner = days.select(F.to_timestamp(F.col("d")).alias("b")).where(
        (F.col("d") == F.last_day("d")) & (F.col("b") > start_ts) & (F.col("b") < end_ts)
    )
    bounds = inner.union(spark.range(1).select(start_ts.alias("b"))).union(spark.range(1).select(end_ts.alias("b")))
    w = Window.orderBy("b")
    return (
        bounds.distinct()
        .select(F.col("b").alias("slice_start"), F.lead("b").over(w).alias("slice_end"))
        .where(F.col("slice_end").isNotNull())
    )


def alert_month_slices(alerts: DataFrame, start: str, end: str) -> DataFrame:
    """Count stored alerts per month-end slice of ``[start, end)``.

    Alerts are bucketed by a range condition against the slice table, which
    has one row per month of the requested range, so it is broadcast; counts
    are then aggregated per slice, and empty slices are kept.
    """
    spark = alerts.sparkSession
    slices = month_end_slices(spark, start, end)
    dated = alerts.where(
        F.col("date").isNotNull()
        & (F.col("date") >= F.to_timestamp(F.lit(start)))
        & (F.col("date") < F.to_timestamp(F.lit(end)))
    ).select("date")
    joined = dated.join(
        F.broadcast(slices),
        (dated["date"] >= slices["slice_start"]) & (dated["date"] < slices["slice_end"]),
        "inner",
    )
    counts = joined.groupBy("slice_start").agg(F.count(F.lit(1)).alias("n_alerts"))
    return (
        slices.join(counts, "slice_start", "left")
        .select("slice_start", "slice_end", F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"))
    )
