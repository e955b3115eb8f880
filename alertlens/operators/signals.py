"""How well alerts, tickets and the threat feed agree with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ticket_agreement(tickets: DataFrame) -> DataFrame:
    """Per severity, how many pairs of tickets about one domain share it.

    ``tickets`` has one row per (name, id). Pairs are counted from group sizes,
    so a domain with very many tickets costs no more than its tickets.
    """
    per_severity = tickets.groupBy("name", "severity").agg(F.count("*").alias("n"))
    totals = tickets.groupBy("name").agg(F.count("*").alias("all"))
    pairs = lambda n: n * (n - 1) / 2
    n, rest = F.col("n"), F.col("all") - F.col("n")
    counted = per_severity.join(totals, "name").groupBy("severity").agg(
        F.sum(pairs(F.col("all")) - pairs(rest)).cast("bigint").alias("n_pairs"), F.sum(pairs(n)).cast("bigint").alias("n_agreeing")
    )
    ids = tickets.groupBy(F.col("severity").alias("_severity")).agg(F.count_distinct("id").alias("n_tickets"))
    return counted.join(ids, F.col("severity").eqNullSafe(F.col("_severity"))).select(
        "severity", "n_tickets", "n_pairs", "n_agreeing", F.when(F.col("n_pairs") > 0, F.col("n_agreeing") / F.col("n_pairs")).alias("agreement")
    )


def signature_yield(alerts: DataFrame, domain_alerts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per alert signature, how many alerts led to a ticket, and after how long.

    An alert with several tickets counts once and waits for the earliest.
    """
    ticketed = tickets.select("date", F.explode("shas").alias("sha")).groupBy("sha").agg(F.min("date").alias("ticket_date"), F.lit(1).alias("ticketed"))
    waiting = (F.unix_micros("ticket_date") - F.unix_micros("date")) / 3_600_000_000
    per_alert = alerts.select("sha", "name", "date").join(ticketed, "sha", "left")
    found = per_alert.groupBy(F.col("name").alias("signature")).agg(
        F.count("*").alias("n_alerts"), F.count("ticketed").alias("n_ticketed"), F.median(waiting).alias("median_hours")
    )
    domains = domain_alerts.groupBy(F.col("alert_name").alias("signature")).agg(F.count_distinct("name").alias("n_domains"))
    return found.join(domains, "signature", "left").select(
        "signature", "n_alerts", F.coalesce("n_domains", F.lit(0)).alias("n_domains"), "n_ticketed",
        (F.col("n_ticketed") / F.col("n_alerts")).alias("ticket_share"), "median_hours",
    )


def _lower(text: Column) -> Column:
    """ASCII letters in lower case, all else as it is."""
    return F.translate(text, _UPPER, _LOWER)


def indicator_sightings(published: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per indicator of the threat feed, the stored alerts that name it and when.

    ``published`` has ``identifier_type, identifier, published`` for domain names
    and addresses. A domain name is also sighted in its subdomains: each host
    gives all its parts after a dot as keys, which makes this a plain join.
    """
    indicators = published.groupBy("identifier_type", _lower(F.col("identifier")).alias("indicator")).agg(F.min("published").alias("published"))
    hosts = F.array_distinct(F.filter(F.concat(F.array("dst"), F.coalesce("hosts_array", F.array().cast("array<string>"))), lambda h: h.isNotNull()))
    hosts = F.transform(hosts, _lower)
    endings = lambda h: F.transform(F.sequence(F.lit(1), F.size(F.split(h, r"\.", -1))), lambda i: F.call_function("substring_index", h, F.lit("."), -i))
    key = lambda kind, names: F.transform(F.array_distinct(names), lambda x: F.struct(F.lit(kind).alias("identifier_type"), x.alias("indicator")))
    addresses = F.concat(hosts, F.array(_lower(F.col("dst_ip"))))
    keys = F.concat(key("DOMAINNAME", F.flatten(F.transform(hosts, endings))), key("IPV4", addresses))
    named = alerts.select("date", F.explode(keys).alias("k")).select("date", "k.*")
    seen = named.join(indicators, ["identifier_type", "indicator"]).groupBy("identifier_type", "indicator").agg(
        F.count("*").alias("n_alerts"), F.count_if(F.col("date") < F.col("published")).alias("n_before"),
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"),
    )
    none = F.lit(0).cast("bigint")
    return indicators.join(seen, ["identifier_type", "indicator"], "left").select(
        "identifier_type", "indicator", "published", F.coalesce("n_alerts", none).alias("n_alerts"), F.coalesce("n_before", none).alias("n_before"), "first_seen", "last_seen"
    )
