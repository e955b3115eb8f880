"""Tables that analysts and operations centres work from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.operators.domains import domain_freshness
from alertlens.operators.ranking import positions_within


def soc_customers(socs: DataFrame) -> DataFrame:
    """Each operations centre and customer once; unnamed ones are left out."""
    pairs = socs.where(F.col("soc").isNotNull()).select("soc", F.explode("customers").alias("customer"))
    return pairs.where(F.col("customer").isNotNull()).distinct()


def triage_queue(socs: DataFrame, domain_alerts: DataFrame, labelled: DataFrame, scores: DataFrame) -> DataFrame:
    """Per operations centre, its customers' alerted domains without a ticket, the most suspicious first.

    Domains without a score come last. Alerts are counted per customer before they
    meet the centres, so a customer of many centres isn't counted over again.
    """
    waiting = domain_alerts.join(labelled.where("ticket_label = 0").select("name"), "name", "left_semi")
    per_customer = waiting.groupBy("name", "customer").agg(F.count("*").alias("n"), F.max("date").alias("last"))
    listed = per_customer.join(soc_customers(socs), "customer").groupBy("soc", "name").agg(F.sum("n").alias("n_alerts"), F.max("last").alias("last_alert"))
    scored = listed.join(scores.select("name", "score", "verdict"), "name", "left")
    placed = positions_within(scored, "soc", [F.desc_nulls_last("score"), F.desc("last_alert"), F.asc("name")])
    return placed.select("soc", "name", "position", "score", "verdict", "n_alerts", "last_alert")


def domain_dossier(
    domain_alerts: DataFrame, live_alerts: DataFrame, tickets: DataFrame, ackers: DataFrame, status: DataFrame, votes: DataFrame, reports: DataFrame
) -> DataFrame:
    """One row per domain that ever alerted, with what is known of it.

    Stored and live alerts form one history, in which an alert that is in both has
    the stored date. ``tickets`` and ``ackers`` have one row per distinct ticket and
    analyst, ``votes`` one per verdict.
    """
    both = domain_alerts.select("name", "sha", F.struct(F.lit(0).alias("source"), "date").alias("seen")).unionByName(
        live_alerts.select("name", "sha", F.struct(F.lit(1).alias("source"), "date").alias("seen"))
    )
    history = domain_freshness(both.groupBy("name", "sha").agg(F.min("seen").alias("seen")).select("name", F.col("seen.date").alias("date")))
    counted = lambda rows, out: rows.groupBy("name").agg(F.count("*").alias(out))
    engines = votes.groupBy("name").agg(*[F.max(F.when(F.col("verdict") == v, F.col("n"))).alias(v) for v in ("malicious", "harmless", "undetected")])
    found = history
    for part in (counted(tickets, "n_tickets"), counted(ackers, "n_ackers"), status.select("name", "status"), engines, reports.select("name", "n_items")):
        found = found.join(part, "name", "left")
    none = F.lit(0).cast("bigint")
    return found.select(
        "name", "n_alerts", "first_seen", "last_seen", "hours_left", "alerts_left", "age",
        F.coalesce("n_tickets", none).alias("n_tickets"), F.coalesce("n_ackers", none).alias("n_ackers"),
        "status", "malicious", "harmless", "undetected", "n_items",
    )


def soc_response_times(socs: DataFrame, live_alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """Per operations centre and month: live alerts, how many were acknowledged, and how fast.

    Percentiles are read off at their positions in each group's sorted times, so no
    group has to fit into one task.
    """
    first = acks.groupBy("sha").agg(F.min("date").alias("acked_at"), F.lit(True).alias("acked"))
    minutes = (F.unix_micros("acked_at") - F.unix_micros("date")) / 60_000_000
    alerts = live_alerts.where(F.col("date").isNotNull()).join(first, "sha", "left")
    rows = alerts.join(soc_customers(socs), "customer").select(
        F.struct("soc", F.date_format("date", "yyyy-MM").alias("month")).alias("group"), "sha", "acked", minutes.alias("minutes")
    )
    counts = rows.groupBy("group").agg(F.count("*").alias("n_alerts"), F.count("acked").alias("n_acked"))
    timed = positions_within(rows.where("minutes is not null").select("group", "minutes", "sha"), "group", ["minutes", "sha"])
    sizes = timed.groupBy("group").agg(F.count("*").alias("n"))
    at = F.col("position")
    middle = at.between(F.floor((F.col("n") + 1) / 2), F.ceil((F.col("n") + 1) / 2))
    found = timed.join(sizes, "group").groupBy("group").agg(
        F.avg(F.when(middle, F.col("minutes"))).alias("median_minutes"),
        F.min(F.when(at * 10 >= F.col("n") * 9, F.col("minutes"))).alias("p90_minutes"),
    )
    return counts.join(found, "group", "left").select("group.soc", "group.month", "n_alerts", "n_acked", "median_minutes", "p90_minutes")


def ticket_exposure(domain_alerts: DataFrame, tickets: DataFrame, domain_tickets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per ticketed domain and customer that alerted on it: is the customer covered by a ticket, and did the traffic go on?

    ``tickets`` are the distinct tickets of each domain, ``domain_tickets`` their
    alerts, and ``alerts`` the stored alerts with ``sha, customer, src_ip``.
    """
    first = tickets.groupBy("name").agg(F.min("date").alias("first_ticket"))
    ticketed = domain_tickets.select("name", "sha").distinct().join(alerts.select("sha", "customer"), "sha")
    covered = ticketed.select(F.col("name").alias("_name"), F.col("customer").alias("_customer"), F.lit(True).alias("covered")).distinct()
    rows = domain_alerts.join(first, "name").join(alerts.select("sha", "src_ip"), "sha", "left")
    after = F.col("date") > F.col("first_ticket")
    groups = rows.groupBy("name", "customer", "first_ticket").agg(
        F.count("*").alias("n_alerts"), F.count_if(after).alias("n_after"),
        F.count_distinct("src_ip").alias("n_sources"), F.count_distinct(F.when(after, F.col("src_ip"))).alias("n_sources_after"),
        F.max("date").alias("last_alert"),
    )
    same = (F.col("name") == F.col("_name")) & F.col("customer").eqNullSafe(F.col("_customer"))
    return groups.join(covered, same, "left").select(
        "name", "customer", "first_ticket", F.coalesce("covered", F.lit(False)).alias("covered"),
        "n_alerts", "n_after", "n_sources", "n_sources_after", "last_alert",
    )


def changed_domains(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed for each of the labelled domains ``after``; domains without a change give no row."""
    old = before.select("name", *[F.col(c).alias(f"_{c}") for c in ("n_alerts", "n_tickets", "alert_first_date", "ticket_label")])
    joined = after.join(old, "name", "left")
    is_new = F.col("_n_alerts").isNull()
    moved = ~F.col("alert_first_date").eqNullSafe(F.col("_alert_first_date"))
    added = lambda c: (F.col(c) - F.coalesce(F.col(f"_{c}"), F.lit(0))).cast("bigint")
    return joined.where(is_new | moved | (added("n_alerts") != 0) | (added("n_tickets") != 0)).select(
        "name", is_new.alias("is_new"), added("n_alerts").alias("alerts_added"), added("n_tickets").alias("tickets_added"),
        (~is_new & moved).alias("first_alert_moved"), F.col("_ticket_label").alias("label_before"), F.col("ticket_label").alias("label_after"),
    )
