"""The attributes of reputation reports that the model reads, each with its type.

One nested type is built from the attribute paths of each part of a report, so a
report is read once, whatever the number of paths, and everything else in it is
left behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.operators.features import DATE_ATTRIBUTES, DOMAIN_DATES, VOTE_STATS
from alertlens.sources.blocklist import PLACEHOLDER_SHA

_VOTES = {f"last_analysis_stats.{s}": "bigint" for s in VOTE_STATS}

#: Attributes of the domain's own report, besides its dates.
DOMAIN_ATTRIBUTES = _VOTES | {
    "popularity_ranks": "map<string, struct<rank: bigint, timestamp: bigint>>",
    "categories": "map<string, string>",
    "registrar": "string",
    "reputation": "bigint",
}
#: Attributes of the items of each relation, besides their dates.
ITEM_ATTRIBUTES = {
    "communicating_files": _VOTES,
    "downloaded_files": _VOTES | {"size": "bigint", "reputation": "bigint", "pe_info.entry_point": "bigint"},
    "referrer_files": {"signature_info.copyright": "string"},
    "urls": _VOTES | {"last_http_response_headers.content-type": "string", "reputation": "bigint"},
    "historical_whois": {"registrar_name": "string", "whois_map.Creation Date": "string"},
    "resolutions": {},
    "siblings": _VOTES,
    "subdomains": _VOTES,
}


def nested_type(paths: dict[str, str]) -> str:
    """The struct type, as DDL text, that holds exactly these dotted paths, in their order."""
    fields: dict[str, dict[str, str] | str] = {}
    for path, kind in paths.items():
        field, _, rest = path.partition(".")
        if rest:
            fields.setdefault(field, {})[rest] = kind
        else:
            fields[field] = kind
    return "struct<%s>" % ", ".join(f"`{f}`: {x if isinstance(x, str) else nested_type(x)}" for f, x in fields.items())


def _read(attributes: Column | str, dates: list[str], others: dict[str, str]) -> Column:
    """The attributes as one typed struct; those missing or of another type are NULL."""
    return F.try_variant_get(attributes, "$", nested_type(dict.fromkeys(dates, "bigint") | others))


def typed_reports(domain_attributes: DataFrame, items: DataFrame) -> DataFrame:
    """``(name, vt)``: the report's ``domain`` part and, per relation, the list of its items in their order.

    ``items`` has (name, relation, slot, attributes), at most one reply's items for each
    relation. A relation without items is an empty list; names without a domain reply
    have none of its attributes.
    """
    typed = {r: _read("attributes", DATE_ATTRIBUTES.get(r, []), others) for r, others in ITEM_ATTRIBUTES.items()}
    of = lambda r: F.when(F.col("relation") == r, F.struct("slot", typed[r].alias("item")))
    lists = items.groupBy("name").agg(*[F.transform(F.sort_array(F.collect_list(of(r))), lambda x: x["item"]).alias(r) for r in typed])
    domain = domain_attributes.select("name", _read("attributes", DOMAIN_DATES, DOMAIN_ATTRIBUTES).alias("domain"))
    return domain.join(lists, "name", "full_outer").select(
        "name", F.struct("domain", *[F.coalesce(r, F.array()).alias(r) for r in typed]).alias("vt")
    )


def model_inputs(domain_table: DataFrame, reports: DataFrame) -> DataFrame:
    """Domains with the fields that the model reads. ``real_alerts`` lacks the placeholder of blocklisted names."""
    return domain_table.join(reports, "name", "left").select(
        "name", "subdomain", "domain", "tld", "alerts", F.filter("alerts", lambda a: ~a["sha"].eqNullSafe(PLACEHOLDER_SHA)).alias("real_alerts"),
        "tickets", "ioc_first_date", "vt",
    )
