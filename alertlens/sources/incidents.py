"""Incident ingest and ticket derivation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.expressions import WATCHED_SIGNATURES, contains_any, is_json_array, is_json_object, variant_string
from alertlens.sources.alerts import first_per_key

RELATED_SCHEMA = "array<struct<alert_name: string, log_sha1: string>>"

INCIDENT_COLUMNS = [
    "number", "created_at", "opened_at", "u_json_valid", "severity", "reference_id",
    "n_related", "fetched_at",
]


def parse_text_time(col) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; other text gives NULL."""
    return F.when(
        col.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per page element, with its position in the page."""
    return pages.select(
        "fetched_at", "page_offset", F.posexplode("result").alias("pos", "inc")
    ).select("fetched_at", "page_offset", "pos", "inc.*")


def parse_incidents(elements: DataFrame) -> DataFrame:
    v = F.try_parse_json("u_json")
    parsed = elements.select("*", v.alias("_u"))
    valid = is_json_object(F.col("_u"))
    related_v = F.variant_get(F.col("_u"), "$.related_alerts", "variant")
    related_is_array = is_json_array(related_v)
    return parsed.select(
        "number",
        parse_text_time(F.col("sys_created_on")).alias("created_at"),
        parse_text_time(F.col("opened_at")).alias("opened_at"),
        valid.alias("u_json_valid"),
        F.when(valid, variant_string(F.col("_u"), "$.severity")).alias("severity"),
        F.when(valid, variant_string(F.col("_u"), "$.reference_id")).alias("reference_id"),
        F.when(valid & related_is_array, F.array_size(F.try_variant_get(related_v, "$", "array<struct<>>")))
        .cast("int")
        .alias("n_related"),
        F.when(valid & related_is_array, F.try_variant_get(related_v, "$", RELATED_SCHEMA)).alias("related_alerts"),
        "fetched_at",
        "page_offset",
        "pos",
    )


def load_incidents(pages: DataFrame, keep_related: bool = False) -> DataFrame:
    """One incident per number: earliest fetch, then lowest page offset, then page position."""
    elements = flatten_pages(pages)
    named = elements.where(F.col("number").isNotNull())
    first = first_per_key(named, ["number"], ["fetched_at", "page_offset", "pos"])
    cols = INCIDENT_COLUMNS + (["related_alerts"] if keep_related else [])
    return parse_incidents(first).select(*cols)


def set_aside_incidents(pages: DataFrame) -> DataFrame:
    """Page elements without a number."""
    return flatten_pages(pages).where(F.col("number").isNull())


def incident_listing(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        "number", F.col("reference_id").alias("karte_id"), "opened_at", "related_alerts"
    )


def derive_tickets(incidents: DataFrame, name_phrases=None) -> DataFrame:
    """Tickets from incidents with any related alert whose name holds a watched phrase.

    ``shas`` lists the non-null hashes of all related alerts, matching or not.
    """
    phrases = name_phrases or WATCHED_SIGNATURES
    rel = F.col("related_alerts")
    relevant = F.exists(rel, lambda a: F.coalesce(contains_any(a["alert_name"], phrases), F.lit(False)))
    return incidents.where(F.col("u_json_valid") & F.coalesce(relevant, F.lit(False))).select(
        F.col("number").alias("id"),
        F.col("created_at").alias("date"),
        "severity",
        F.filter(F.transform(rel, lambda a: a["log_sha1"]), lambda s: s.isNotNull()).alias("shas"),
    )


def valid_tickets(tickets: DataFrame) -> DataFrame:
    valid = (
        F.col("date").isNotNull() & F.col("shas").isNotNull() & F.col("id").isNotNull() & F.col("severity").isNotNull()
    )
    return tickets.withColumn("valid", valid)


def only_valid_tickets(tickets: DataFrame) -> DataFrame:
    return valid_tickets(tickets).where("valid").drop("valid")


def incremental_incidents(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming incidents created at or after the newest stored creation time, not yet stored.

    The high-water mark is a one-row aggregate joined back to the incoming rows.
    """
    mark = stored.agg(F.max("created_at").alias("_mark"))
    taken = incoming.crossJoin(F.broadcast(mark)).where(
        F.col("created_at").isNotNull() & (F.col("_mark").isNull() | (F.col("created_at") >= F.col("_mark")))
    )
    return taken.join(stored.select("number"), "number", "left_anti").drop("_mark")
