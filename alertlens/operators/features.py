"""Point-in-time features of domains, kept as long tables ``(name, feature, ...)``.

Statistics are computed per (relation, attribute) over all items known
before the domain's first alert. Wide per-slot columns are never built: the
feature vector is assembled from the long table at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.expressions import is_json_number


VOTE_STATS = ["harmless", "malicious", "suspicious", "undetected", "timeout"]

# Numeric item attributes summarised per relation.
NUMERIC_ATTRIBUTES = {
    "communicating_files": [f"last_analysis_stats.{s}" for s in VOTE_STATS],
    "siblings": [f"last_analysis_stats.{s}" for s in VOTE_STATS],
    "subdomains": [f"last_analysis_stats.{s}" for s in VOTE_STATS],
    "urls": [f"last_analysis_stats.{s}" for s in VOTE_STATS] + ["reputation"],
    "downloaded_files": [f"last_analysis_stats.{s}" for s in VOTE_STATS] + ["size", "reputation", "pe_info.entry_point"],
}

_FILE_DATES = ["creation_date", "first_submission_date", "last_analysis_date", "last_modification_date", "last_submission_date"]

# Item date fields summarised as offsets from the first alert, per relation.
DATE_ATTRIBUTES = {
    "communicating_files": _FILE_DATES,
    "downloaded_files": _FILE_DATES,
    "referrer_files": _FILE_DATES,
    "urls": ["creation_date", "last_https_certificate_date", "last_modification_date", "last_update_date"],
    "historical_whois": ["first_seen_date", "last_updated"],
    "resolutions": ["date"],
    "subdomains": [
        "creation_date", "last_dns_records_date", "last_https_certificate_date", "last_modification_date", "last_update_date",
    ],
}

# Date fields of the domain reply itself, as offsets from the first alert.
DOMAIN_DATES = [
    "creation_date", "last_dns_records_date", "last_https_certificate_date", "last_modification_date", "last_update_date",
]

ONE_HOT_GROUPS = ["domain_registrar", "tld", "domain_categories", "url_header_content", "historical_whois"]

STAT_NAMES = ["n", "mean", "std"]


def _path(path: str) -> str:
    """A variant path for a dotted attribute name; keys with '-' or spaces use brackets."""
    parts = path.split(".")
    return "$" + "".join(f"['{p}']" if any(ch in p for ch in "- ") else f".{p}" for p in parts)


def _number(path: str, col: str = "attributes") -> F.Column:
    """A numeric attribute as double, only when it is a JSON number."""
    v = F.variant_get(F.col(col), _path(path), "variant")
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def stat_features() -> list[str]:
    return [f"vt_stats.{r}.{a}" for r, attrs in NUMERIC_ATTRIBUTES.items() for a in attrs]


def time_stat_features() -> list[str]:
    return [f"vt_stats.{r}.delta_{f}" for r, fields in DATE_ATTRIBUTES.items() for f in fields]


def _summarise(values: DataFrame, domains: DataFrame, features: list[str]) -> DataFrame:
    """count / mean / sample std per (name, feature), for every domain and feature."""
    agg = values.groupBy("name", "feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )
    grid = domains.select("name", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    return grid.join(agg, ["name", "feature"], "left").select(
        "name",
        "feature",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("mean").cast("double"),
        F.col("std").cast("double"),
    )


def _per_relation_values(items: DataFrame, per_relation: dict, to_value=None) -> DataFrame:
    """(name, feature, value) rows from one pass over the items.

    Each item expands to (feature, raw attribute) pairs of its own relation;
    the raw attribute is typed once per row after the explode, which keeps
    the generated code small.
    """
    arrays = None
    for relation, attrs in per_relation.items():
        arr = F.array(
            *[
                F.struct(F.lit(f"vt_stats.{relation}.{name}").alias("feature"),
                         F.variant_get(F.col("attributes"), _path(a), "variant").alias("raw"))
                for a, name in attrs
            ]
        )
        cond = F.col("relation") == relation
        arrays = F.when(cond, arr) if arrays is None else arrays.when(cond, arr)
    extra = [c for c in ["alert_first_date"] if c in items.columns]
    rows = items.where(F.col("relation").isin(*per_relation)).select("name", *extra, F.explode(arrays).alias("_f"))
    number = F.when(is_json_number(F.col("_f.raw")), F.try_variant_get(F.col("_f.raw"), "$", "double"))
    value = to_value(number) if to_value else number
    return rows.select("name", F.col("_f.feature").alias("feature"), value.alias("value"))


def relation_stats(pit_items: DataFrame, domains: DataFrame) -> DataFrame:
    """Count, mean and sample std of numeric item attributes, per domain and (relation, attribute)."""
    spec = {r: [(a, a) for a in attrs] for r, attrs in NUMERIC_ATTRIBUTES.items()}
    return _summarise(_per_relation_values(pit_items, spec), domains, stat_features())


def relation_time_stats(pit_items: DataFrame, domains: DataFrame) -> DataFrame:
    """The same statistics over item dates as fractional days from the first alert."""
    spec = {r: [(f, f"delta_{f}") for f in fields] for r, fields in DATE_ATTRIBUTES.items()}
    first_us = F.unix_micros("alert_first_date").cast("double")
    values = _per_relation_values(pit_items, spec, lambda n: (n * F.lit(1e6) - first_us) / F.lit(86_400e6))
    return _summarise(values, domains, time_stat_features())


def time_deltas(domain_attrs: DataFrame, first_alerts: DataFrame) -> DataFrame:
    """Domain-level reply dates as fractional days from the first alert (not time-filtered)."""
    j = domain_attrs.join(first_alerts.select("name", "alert_first_date"), "name")
    first_us = F.unix_micros("alert_first_date").cast("double")
    rows = j.select(
        "name",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f"delta_vt.domain.data.attributes.{f}").alias("feature"),
                        ((_number(f) * F.lit(1e6) - first_us) / F.lit(86_400e6)).alias("delta_days"),
                    )
                    for f in DOMAIN_DATES
                ]
            )
        ).alias("_f"),
    )
    return rows.select("name", "_f.feature", "_f.delta_days")


def domain_report_numbers(domain_attrs: DataFrame) -> DataFrame:
    """Engine votes, reputation and popularity ranks of each domain's own report: ``(name, feature, value)``.

    Every domain has a row for every ranking that ranks any of them; what is missing
    or not a number is NULL. The number of rankings is small, whatever the number of domains.
    """
    prefix = "vt.domain.data.attributes."
    ranks = F.try_variant_get(F.col("attributes"), "$.popularity_ranks", "map<string, variant>")
    held = domain_attrs.select("name", "attributes", F.coalesce(ranks, F.create_map().cast("map<string, variant>")).alias("_ranks"))
    lists = held.select(F.explode(F.map_keys("_ranks")).alias("list")).agg(F.array_sort(F.collect_set("list")).alias("_lists"))
    fixed = [F.struct(F.lit(prefix + a).alias("feature"), _number(a).alias("value")) for a in [f"last_analysis_stats.{s}" for s in VOTE_STATS] + ["reputation"]]
    rank = F.variant_get(F.try_element_at("_ranks", F.col("list")), "$.rank", "variant")
    value = F.when(is_json_number(rank), F.try_variant_get(rank, "$", "double"))
    ranked = held.crossJoin(F.broadcast(lists)).select("name", "_ranks", F.explode("_lists").alias("list"))
    return held.select("name", F.explode(F.array(*fixed)).alias("_f")).select("name", "_f.feature", "_f.value").unionByName(
        ranked.select("name", F.concat(F.lit(prefix + "popularity_ranks."), "list", F.lit(".rank")).alias("feature"), value.alias("value"))
    )


def one_hot_tokens(domain_attrs: DataFrame, parts: DataFrame, pit_items: DataFrame, domains: DataFrame) -> DataFrame:
    """Present-value tokens ``group_value`` per domain, one row per distinct (name, token)."""
    names = domains.select("name")
    registrar = domain_attrs.select(
        "name", F.lit("domain_registrar").alias("group"),
        F.try_variant_get(F.col("attributes"), "$.registrar", "string").alias("value"),
    )
    tld = parts.select("name", F.lit("tld").alias("group"), F.col("tld").alias("value"))
    cats = domain_attrs.select(
        "name", F.lit("domain_categories").alias("group"),
        F.explode(F.map_values(F.try_variant_get(F.col("attributes"), "$.categories", "map<string,string>"))).alias("value"),
    )
    content = pit_items.where(F.col("relation") == "urls").select(
        "name", F.lit("url_header_content").alias("group"),
        F.try_variant_get(F.col("attributes"), "$.last_http_response_headers['content-type']", "string").alias("value"),
    )
    whois = pit_items.where(F.col("relation") == "historical_whois").select(
        "name", F.lit("historical_whois").alias("group"),
        F.try_variant_get(F.col("attributes"), "$.registrar_name", "string").alias("value"),
    )
    allv = registrar.unionByName(tld).unionByName(cats).unionByName(content).unionByName(whois)
    return (
        allv.where(F.col("value").isNotNull())
        .join(names, "name", "left_semi")
        .select("name", "group", "value", F.concat_ws("_", "group", "value").alias("token"))
        .distinct()
    )


def drop_sparse_columns(stats: DataFrame, max_null: float = 0.8) -> DataFrame:
    """Share of domains with a NULL mean per feature; kept when at most ``max_null``."""
    return stats.groupBy("feature").agg(
        (F.count_if(F.col("mean").isNull()) / F.count(F.lit(1))).alias("null_share")
    ).withColumn("kept", F.col("null_share") <= F.lit(max_null))


def drop_constant_columns(tokens: DataFrame) -> DataFrame:
    """Distinct values per one-hot group; a group with exactly one value is dropped."""
    spark = tokens.sparkSession
    groups = spark.createDataFrame([(g,) for g in ONE_HOT_GROUPS], "feature_group string")
    counts = tokens.groupBy(F.col("group").alias("feature_group")).agg(F.count_distinct("value").alias("n_values"))
    return groups.join(counts, "feature_group", "left").select(
        "feature_group",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        (F.coalesce("n_values", F.lit(0)) != 1).alias("kept"),
    )


def stats_long(stats: DataFrame) -> DataFrame:
    """(name, feature, stat, value) rows from a stats table with n, mean and std."""
    return stats.select(
        "name",
        "feature",
        F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in STAT_NAMES])).alias("_s"),
    ).select("name", "feature", "_s.stat", "_s.value")


def fit_minmax(values: DataFrame, keys: list[str]) -> DataFrame:
    """Min and max of non-null ``value`` per key."""
    return values.groupBy(*keys).agg(F.min("value").alias("min"), F.max("value").alias("max"))


def apply_minmax(values: DataFrame, bounds: DataFrame, keys: list[str]) -> DataFrame:
    """``(value - min) / (max - min)``; 0 when max = min; NULL stays NULL; no clipping."""
    j = values.join(bounds, keys, "left")
    scaled = F.when(F.col("value").isNull(), F.lit(None)).when(
        F.col("max") == F.col("min"), F.lit(0.0)
    ).otherwise((F.col("value") - F.col("min")) / (F.col("max") - F.col("min")))
    return j.withColumn("scaled", scaled.cast("double")).drop("min", "max")
