"""Analyst evidence tables over reputation items, and their per-domain top-k views.

A missing attribute gives NULL in its column; the row always stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions.expressions import floor_day
from alertlens.operators.ranking import top_k_within
from alertlens.sources.reputation import attr, attr_epoch

VOTES = ["harmless", "malicious", "undetected"]


def _of(items: DataFrame, relation: str) -> DataFrame:
    return items.where(F.col("relation") == relation)


def _tags(empty_when_absent: bool = False) -> F.Column:
    tags = attr("tags", "array<string>")
    joined = F.array_join(tags, " ")
    return F.coalesce(joined, F.lit("")) if empty_when_absent else joined


def _votes() -> list[F.Column]:
    return [attr(f"last_analysis_stats.{v}", "bigint").alias(v) for v in VOTES]


def url_evidence(items: DataFrame) -> DataFrame:
    return _of(items, "urls").select(
        "name", "slot",
        _tags().alias("tags"),
        floor_day(attr_epoch("last_analysis_date")).alias("analysis_day"),
        *_votes(),
        attr("url").alias("url"),
    )


def communicating_file_evidence(items: DataFrame) -> DataFrame:
    return _of(items, "communicating_files").select(
        "name", "slot",
        _tags().alias("tags"),
        floor_day(attr_epoch("last_analysis_date")).alias("analysis_day"),
        *_votes(),
        attr("sha256").alias("sha"),
        attr("magic").alias("magic"),
    )


def downloaded_file_evidence(items: DataFrame) -> DataFrame:
    return _of(items, "downloaded_files").select(
        "name", "slot",
        _tags().alias("tags"),
        floor_day(attr_epoch("last_analysis_date")).alias("analysis_day"),
        *_votes(),
        attr("reputation", "bigint").alias("reputation"),
        attr("sha256").alias("sha"),
    )


def sibling_evidence(items: DataFrame) -> DataFrame:
    cats = F.try_variant_get(F.col("attributes"), "$.categories", "map<string,string>")
    cat_text = F.array_join(F.transform(F.array_sort(F.map_entries(cats)), lambda e: e["value"]), " ")
    return _of(items, "siblings").select(
        "name", "slot",
        attr("registrar").alias("registrar"),
        floor_day(attr_epoch("last_modification_date")).alias("modification_day"),
        floor_day(attr_epoch("last_update_date")).alias("update_day"),
        *_votes(),
        attr("whois").alias("whois"),
        _tags(empty_when_absent=True).alias("tags"),
        F.coalesce(cat_text, F.lit("")).alias("categories"),
    )


def whois_evidence(items: DataFrame) -> DataFrame:
    return _of(items, "historical_whois").select(
        "name", "slot",
        attr("registrar_name").alias("registrar"),
        floor_day(attr_epoch("first_seen_date")).alias("first_seen_day"),
        floor_day(attr_epoch("last_updated")).alias("updated_day"),
        attr("whois_map['Creation Date']").alias("creation"),
        attr("whois_map['Registry Expiry Date']").alias("expiry"),
        attr("whois_map['Updated Date']").alias("updated"),
    )


def resolution_history(items: DataFrame) -> DataFrame:
    """DNS resolutions per name, newest first (NULL dates last, ties by slot).

    A name has one resolutions list of at most 25 items, so the window is bounded.
    """
    res = _of(items, "resolutions").select(
        "name", "slot",
        attr_epoch("date").alias("date"),
        attr("host_name").alias("host_name"),
        attr("ip_address").alias("ip_address"),
        attr("resolver").alias("resolver"),
    )
    newest = Window.partitionBy("name").orderBy(F.col("date").desc_nulls_last(), "slot")
    return res.withColumn("position", F.row_number().over(newest)).select("name", F.col("position").cast("int"), "slot", "date", "host_name", "ip_address", "resolver")


def _melt_votes(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(v).alias("verdict"), F.col(v).alias("votes")) for v in VOTES])).alias("_m"),
    ).select(*keep, "_m.verdict", "_m.votes")


def top_url_votes(url_ev: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("analysis_day").desc_nulls_last(), F.col("malicious").desc_nulls_last(), F.col("slot")]
    top = top_k_within(url_ev, "name", order, k)
    return _melt_votes(top, ["name", "rank", "slot", "url", "analysis_day"]).select(
        "name", F.col("rank").cast("int"), "slot", "url", "analysis_day", "verdict", "votes"
    )


def top_file_votes(file_ev: DataFrame, k: int = 10, magic_chars: int = 60) -> DataFrame:
    order = [F.col("analysis_day").desc_nulls_last(), F.col("malicious").desc_nulls_last(), F.col("slot")]
    top = top_k_within(file_ev, "name", order, k).withColumn("magic", F.substring("magic", 1, magic_chars))
    return _melt_votes(top, ["name", "rank", "slot", "sha", "magic", "analysis_day"]).select(
        "name", F.col("rank").cast("int"), "slot", "sha", "magic", "analysis_day", "verdict", "votes"
    )


def top_siblings(sib_ev: DataFrame, k: int = 15) -> DataFrame:
    order = [F.col("modification_day").desc_nulls_last(), F.col("slot")]
    top = top_k_within(sib_ev, "name", order, k)
    return top.select(
        "name", F.col("rank").cast("int"), "slot", "registrar", "modification_day", "malicious", "tags", "categories"
    )
