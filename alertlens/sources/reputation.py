"""Replies of the domain-reputation service: latest reply, status, clean keys, report, items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.expressions import epoch_number_to_ts, is_json_array, is_json_number, is_json_object
from alertlens.sources.alerts import first_per_key

# The eight relation lists of a report, and the votes endpoint, in lookup order.
RELATIONS = [
    "communicating_files",
    "downloaded_files",
    "historical_whois",
    "referrer_files",
    "resolutions",
    "siblings",
    "subdomains",
    "urls",
]
ENDPOINTS = RELATIONS + ["votes"]
LOOKUP_LIMIT = 25

# Item attribute that dates an item, per relation; the others use last_modification_date.
ITEM_CLOCK = {"historical_whois": "last_updated", "resolutions": "date"}

# Characters not allowed in stored keys, and their replacement.
FORBIDDEN_KEY_CHARS = "[]$,."
KEY_REPLACEMENT = "_"

# A JSON text token: a string (with a trailing colon when it is a key) or a run of non-string text.
JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+":?|[^"]++'


def latest_replies(responses: DataFrame) -> DataFrame:
    """The latest reply per (name, endpoint), with the body parsed (``v``, NULL when not JSON)."""
    latest = first_per_key(responses, ["name", "endpoint"], [F.col("fetched_at").desc()])
    return latest.select("name", "endpoint", "fetched_at", F.try_parse_json("body").alias("v"))


def error_object(v) -> F.Column:
    return is_json_object(v) & is_json_object(F.variant_get(v, "$.error", "variant"))


def classify_enrichment(replies: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """One enrichment status per looked-up name, judged on its latest domain reply.

    ``replies`` are latest replies. Names come from the replies unless given.
    """
    code = F.try_variant_get(F.col("v"), "$.error.code", "string")
    per_reply = replies.select(
        "name",
        "endpoint",
        "fetched_at",
        F.when(F.col("endpoint").isNotNull() & error_object(F.col("v")), 1).otherwise(0).alias("_failed"),
    )
    per_name = per_reply.groupBy("name").agg(
        F.max(F.when(F.col("endpoint").isNull(), F.col("fetched_at"))).alias("fetched_at"),
        F.sum("_failed").cast("int").alias("failed_relations"),
        F.max(F.when(F.col("endpoint").isNull(), F.lit(True))).alias("_has_domain"),
    )
    domain = replies.where(F.col("endpoint").isNull()).select(
        "name",
        is_json_object(F.col("v")).alias("_obj"),
        code.alias("error_code_raw"),
    )
    j = per_name.join(domain, "name", "left")
    status = (
        F.when(F.col("_has_domain").isNull(), F.lit("other"))
        .when(~F.col("_obj"), F.lit("content_error"))
        .when(F.col("error_code_raw") == "QuotaExceededError", F.lit("quota"))
        .when(F.col("error_code_raw") == "NotFoundError", F.lit("not_found"))
        .when(F.col("error_code_raw").isNotNull(), F.lit("other"))
        .otherwise(F.lit("ok"))
    )
    out = j.select(
        "name",
        status.alias("status"),
        F.when(F.col("_obj"), F.col("error_code_raw")).alias("error_code"),
        "fetched_at",
        "failed_relations",
    )
    if names is not None:
        out = names.select("name").distinct().join(out, "name", "left").select(
            "name",
            F.coalesce("status", F.lit("other")).alias("status"),
            "error_code",
            "fetched_at",
            F.coalesce("failed_relations", F.lit(0)).cast("int").alias("failed_relations"),
        )
    return out


def sanitize_keys(df: DataFrame, v) -> DataFrame:
    """Add ``valid_json, clean_body, collision`` for a parsed JSON column, NULL when it wasn't JSON.

    The body is normalized by a parse/serialize round trip, split into string
    and non-string tokens, and each key token has the forbidden characters
    translated one for one. Translation keeps the text length, so a second
    round trip that loses length means two keys of one object became equal.
    """
    tokens = F.regexp_extract_all(F.to_json(v), F.lit(JSON_TOKEN), 0)
    cleaned_tokens = F.transform(
        tokens,
        lambda t: F.when(t.endswith('":'), F.translate(t, FORBIDDEN_KEY_CHARS, KEY_REPLACEMENT * 5)).otherwise(t),
    )
    collided = F.length(F.to_json(F.try_parse_json("_cleaned"))) != F.length("_cleaned")
    # Each step is a column, as a text that is used several times would be cleaned as often.
    found = df.select("*", v.isNotNull().alias("valid_json"), F.array_join(cleaned_tokens, "").alias("_cleaned"))
    found = found.withColumn("collision", F.when(F.col("valid_json"), F.coalesce(collided, F.lit(True))).otherwise(F.lit(False)))
    return found.withColumn("clean_body", F.when(F.col("valid_json") & ~F.col("collision"), F.col("_cleaned"))).drop("_cleaned")


def sanitize_json_keys(responses: DataFrame) -> DataFrame:
    parsed = responses.select("name", "endpoint", "fetched_at", F.try_parse_json("body").alias("v"))
    return sanitize_keys(parsed, F.col("v")).select("name", "endpoint", "fetched_at", "valid_json", "clean_body", "collision")


def assemble_reports(replies: DataFrame, status: DataFrame) -> DataFrame:
    """Fold each 'ok' name's latest replies into one JSON report keyed by endpoint.

    A name has at most ten latest replies, so each group is bounded.
    """
    ok = status.where(F.col("status") == "ok").select("name")
    data = F.variant_get(F.col("v"), "$.data", "variant")
    n_data = F.when(
        F.col("endpoint").isin(*RELATIONS) & is_json_array(data),
        F.array_size(F.try_variant_get(data, "$", "array<struct<>>")),
    ).otherwise(F.lit(0))
    entries = sanitize_keys(replies.join(ok, "name", "left_semi"), F.col("v")).select(
        "name",
        F.concat(
            F.lit('"'), F.coalesce(F.col("endpoint"), F.lit("domain")), F.lit('":'), F.coalesce("clean_body", F.lit("null"))
        ).alias("_entry"),
        n_data.alias("_n"),
    )
    return entries.groupBy("name").agg(
        F.concat(F.lit("{"), F.array_join(F.sort_array(F.collect_list("_entry")), ","), F.lit("}")).alias("report"),
        F.sum("_n").cast("bigint").alias("n_items"),
    )


def relation_items(replies: DataFrame) -> DataFrame:
    """One row per item of the latest reply of each (name, relation).

    Keeps the item's ``attributes`` as a variant for reads downstream.
    """
    rel = replies.where(F.col("endpoint").isin(*RELATIONS) & is_json_object(F.col("v")))
    data = F.variant_get(F.col("v"), "$.data", "variant")
    items = rel.where(is_json_array(data)).select(
        "name",
        F.col("endpoint").alias("relation"),
        F.posexplode(F.try_variant_get(data, "$", "array<struct<type: string, id: string, attributes: variant>>")).alias("slot", "item"),
    )
    attrs = F.col("attributes")
    dated_by = F.variant_get(attrs, "$.last_modification_date", "variant")
    for relation, field in ITEM_CLOCK.items():
        dated_by = F.when(F.col("relation") == relation, F.variant_get(attrs, f"$.{field}", "variant")).otherwise(dated_by)
    clock = epoch_number_to_ts(F.col("_dated_by"))
    items = items.select("*", "item.attributes").withColumn("_dated_by", dated_by)
    n_attr = F.when(is_json_object(attrs), F.size(F.try_variant_get(attrs, "$", "map<string,struct<>>"))).otherwise(F.lit(0))
    return items.select(
        "name",
        "relation",
        F.col("slot").cast("int").alias("slot"),
        F.col("item.type").alias("item_type"),
        F.col("item.id").alias("item_id"),
        clock.alias("clock"),
        n_attr.cast("int").alias("n_attributes"),
        "attributes",
    )


def enrichment_requests(pending_names: DataFrame) -> DataFrame:
    """Ten lookups per pending name: the domain itself, eight relations and votes."""
    endpoints = F.array(F.lit(None).cast("string"), *[F.lit(e) for e in ENDPOINTS])
    return pending_names.select("name", F.explode(endpoints).alias("endpoint")).select(
        "name",
        "endpoint",
        F.concat(
            F.lit("domains/"), F.col("name"),
            F.when(F.col("endpoint").isNotNull(), F.concat(F.lit("/"), F.col("endpoint"))).otherwise(F.lit("")),
        ).alias("path"),
        F.lit(LOOKUP_LIMIT).cast("int").alias("lookup_limit"),
    )


def attr(path: str, kind: str = "string", col: str = "attributes") -> F.Column:
    """Read an attribute path of a variant column, cast to ``kind``; NULL when missing or not castable."""
    return F.try_variant_get(F.col(col), f"$.{path}", kind)


def attr_number(path: str, col: str = "attributes") -> F.Column:
    """A numeric attribute as double, only when it is a JSON number."""
    v = F.variant_get(F.col(col), f"$.{path}", "variant")
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def attr_epoch(path: str, col: str = "attributes") -> F.Column:
    return epoch_number_to_ts(F.variant_get(F.col(col), f"$.{path}", "variant"))
