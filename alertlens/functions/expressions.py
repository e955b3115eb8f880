"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases of the triage export search, matched case-insensitively on the raw alert text.
EXPORT_SEARCH_PHRASES = [
    "blacklisted hostname",
    "threatlist hostname",
    "known C2 hostname/domain",
    "known Malware hostname/domain",
    "Typosquat domain",
    "malicious executable download (Domain reputation)",
    "outbound requests (vendor malicious category, sparse single host)",
]

# Watched signature phrases, matched case-sensitively on the alert name. They
# select relevant incidents, the export's name pattern and live alerts.
WATCHED_SIGNATURES = [
    "blacklisted domain",
    "blacklisted hostname",
    "threatlist hostname",
    "known C2 hostname",
    "known Malware hostname",
    "Typosquat domain",
    "malicious executable download",
    "outbound requests (vendor malicious category, sparse single host)",
]

# Filter values the export search excludes.
EXCLUDED_FILTERS = ["2", "3"]


def contains_any(col: Column, phrases: list[str], ignore_case: bool = False) -> Column:
    """True when ``col`` contains one of ``phrases`` as a plain substring."""
    target = F.lower(col) if ignore_case else col
    terms = [p.lower() if ignore_case else p for p in phrases]
    return reduce(lambda a, b: a | b, [F.instr(target, F.lit(t)) > 0 for t in terms])


def json_type(v: Column) -> Column:
    """JSON type of a variant value: string, double, integer, null, missing, or another type name.

    A number with a fraction or exponent is a double; a whole number is an integer.
    Whole numbers of up to 18 digits parse as integers, so a decimal of that size
    without decimal places was written with a fraction of zero, like ``12.0``.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "VOID", F.lit("null"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(s.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit("integer"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(s))
    )


def variant_string(v: Column, path: str) -> Column:
    """The string at ``path``; NULL when missing or not a JSON string."""
    field = F.variant_get(v, path, "variant") if path != "$" else v
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, path, "string"))


def number(v: Column) -> Column:
    """A variant that is a JSON number, as double; NULL for anything else."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def is_json_object(v: Column) -> Column:
    """True for an object. Its fields aren't read, so this costs the same for any size."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_json_array(v: Column) -> Column:
    """True for an array, whatever it holds."""
    return F.try_variant_get(v, "$", "array<struct<>>").isNotNull()


def is_json_number(v: Column) -> Column:
    """True for a number, NULL when missing."""
    return F.schema_of_variant(v).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")


def epoch_seconds_to_ts(text: Column) -> Column:
    """Decimal epoch seconds (as text or number) to a timestamp, truncated to microseconds.

    Text that is not a number gives NULL.
    """
    d = text.cast("string")
    as_dec = F.when(d.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), d.try_cast("decimal(38,12)"))
    return F.timestamp_micros((as_dec * F.lit(1000000)).try_cast("bigint"))


def hosts_array(dst: Column, dest_host_uniq: Column) -> Column:
    """Host list of an alert.

    Missing, NULL or 'N/A' host list gives ``[dst]`` (``[]`` when dst is NULL);
    '' gives ``[]``; otherwise the comma-separated parts, empty parts dropped,
    untrimmed, order and repeats kept.
    """
    from_dst = F.when(dst.isNull(), F.array().cast("array<string>")).otherwise(F.array(dst))
    parts = F.filter(F.split(dest_host_uniq, ",", -1), lambda p: p != F.lit(""))
    return (
        F.when(dest_host_uniq.isNull() | (dest_host_uniq == "N/A"), from_dst)
        .when(dest_host_uniq == "", F.array().cast("array<string>"))
        .otherwise(parts)
    )


IP_PATTERN = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
HOST_PATTERN = r"\A[A-Za-z0-9._-]+\z"


def host_class(name: Column) -> Column:
    """'ip' for four dotted groups of 1-3 digits, 'valid' for a dotted name of
    ASCII letters, digits, '.', '_' and '-', else 'invalid'. The whole string must match."""
    return (
        F.when(name.rlike(IP_PATTERN), F.lit("ip"))
        .when(name.rlike(HOST_PATTERN) & (F.instr(name, ".") > 0), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def floor_day(ts: Column) -> Column:
    return F.date_trunc("day", ts)


def epoch_number_to_ts(v: Column) -> Column:
    """A JSON number of epoch seconds (variant) to a timestamp; NULL when not a number."""
    return F.when(
        is_json_number(v),
        F.timestamp_micros((F.try_variant_get(v, "$", "decimal(38,9)") * F.lit(1000000)).try_cast("bigint")),
    )
