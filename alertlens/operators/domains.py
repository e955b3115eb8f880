"""The per-domain alert and ticket history, kept as long tables keyed by ``name``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.operators.ranking import positions_within


def domain_alerts(valid_alerts: DataFrame) -> DataFrame:
    """One row per (host, alert) of valid alerts.

    A host listed twice in one alert gives one row: hosts are made distinct
    inside each alert before the explode, so no shuffle is needed.
    """
    return valid_alerts.select(
        F.explode(F.array_distinct("hosts_array")).alias("name"),
        "sha",
        "date",
        F.col("name").alias("alert_name"),
        "customer",
    )


def ticket_alert_hosts(valid_tickets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Link tickets to the stored alerts they list, and to those alerts' hosts.

    A repeated hash in one ticket counts once; unknown hashes link nothing.
    """
    t = valid_tickets.select("id", "date", "severity", F.explode(F.array_distinct("shas")).alias("sha"))
    a = alerts.select("sha", F.array_distinct("hosts_array").alias("_hosts"))
    return t.join(a, "sha", "inner").select(
        "id", "sha", F.explode("_hosts").alias("host"), "date", "severity"
    )


def domain_names(domain_alerts_df: DataFrame) -> DataFrame:
    """Distinct alerted names (partial aggregation absorbs hot hosts map-side)."""
    return domain_alerts_df.select("name").distinct()


def domain_tickets(ticket_hosts: DataFrame, domain_alerts_df: DataFrame) -> DataFrame:
    """Ticket entries of known domains: one row per (name, ticket, alert)."""
    known = domain_names(domain_alerts_df)
    return (
        ticket_hosts.withColumnRenamed("host", "name")
        .join(known, "name", "left_semi")
        .select("name", "id", "sha", "date", "severity")
    )


def first_alert(domain_alerts_df: DataFrame) -> DataFrame:
    """Alert count and first alert (earliest date, then smallest sha) per name."""
    agg = domain_alerts_df.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.min(F.struct("date", "sha", "alert_name")).alias("_first"),
    )
    return agg.select(
        "name",
        "n_alerts",
        F.col("_first.sha").alias("alert_first_sha"),
        F.col("_first.date").alias("alert_first_date"),
        F.col("_first.alert_name").alias("alert_first_name"),
    )


def ticket_summary(domain_tickets_df: DataFrame) -> DataFrame:
    """Distinct ticket count and first ticket (earliest date, then smallest id) per name."""
    agg = domain_tickets_df.groupBy("name").agg(
        F.count_distinct("id").alias("n_tickets"),
        F.min(F.struct("date", "id", "severity")).alias("_first"),
    )
    return agg.select(
        "name",
        "n_tickets",
        F.col("_first.id").alias("ticket_first_id"),
        F.col("_first.date").alias("ticket_first_date"),
        F.col("_first.severity").alias("ticket_first_severity"),
    )


def labelled_domains(domain_alerts_df: DataFrame, domain_tickets_df: DataFrame) -> DataFrame:
    """Per alerted domain: alert count, first alert, ticket count, label and first ticket.

    Both sides are aggregated to one row per name before the join, so the
    join is one-to-one whatever the skew of the inputs.
    """
    alerts = first_alert(domain_alerts_df)
    tickets = ticket_summary(domain_tickets_df)
    n_tickets = F.coalesce(F.col("n_tickets"), F.lit(0)).cast("bigint")
    return alerts.join(tickets, "name", "left").select(
        "name",
        F.col("n_alerts").cast("bigint").alias("n_alerts"),
        "alert_first_sha",
        "alert_first_date",
        "alert_first_name",
        n_tickets.alias("n_tickets"),
        (n_tickets > 0).cast("int").alias("ticket_label"),
        F.coalesce("ticket_first_id", F.lit("")).alias("ticket_first_id"),
        "ticket_first_date",
        F.coalesce("ticket_first_severity", F.lit("")).alias("ticket_first_severity"),
    )


def domain_freshness(domain_alerts_df: DataFrame, max_hours: int = 72, max_alerts: int = 10) -> DataFrame:
    """Hours and alerts left before a domain's alert history counts as old; no hours nor age without any date."""
    agg = domain_alerts_df.groupBy("name").agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"), F.count(F.lit(1)).alias("n_alerts")
    )
    span_hours = F.floor((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(3_600_000_000))
    hours_left = F.when(span_hours.isNotNull(), F.greatest(F.lit(max_hours) - span_hours, F.lit(0))).cast("bigint")
    return agg.select(
        "name",
        "first_seen",
        "last_seen",
        F.col("n_alerts").cast("bigint").alias("n_alerts"),
        hours_left.alias("hours_left"),
        F.greatest(F.lit(max_alerts) - F.col("n_alerts"), F.lit(0)).cast("bigint").alias("alerts_left"),
        F.when(hours_left == 0, F.lit("old")).when(hours_left > 0, F.lit("fresh")).alias("age"),
    )


def alert_timeline(domain_alerts_df: DataFrame) -> DataFrame:
    """Each domain's alerts, oldest first (ties by sha), numbered from 1."""
    ranked = positions_within(domain_alerts_df, "name", ["date", "sha"])
    return ranked.select(
        F.col("name").alias("domain"), "position", "customer", "date", F.col("alert_name").alias("name")
    )


def distinct_tickets(domain_tickets_df: DataFrame) -> DataFrame:
    """Distinct (name, ticket) rows and the distinct ticket count per name."""
    per_ticket = domain_tickets_df.groupBy("name", "id").agg(
        F.first("date").alias("date"), F.first("severity").alias("severity")
    )
    counts = per_ticket.groupBy("name").agg(F.count(F.lit(1)).alias("n_tickets"))
    return per_ticket.join(counts, "name").select(
        "name", "id", "date", "severity", F.col("n_tickets").cast("bigint")
    )


def domain_records(records: DataFrame, names: list[str]) -> DataFrame:
    """Rows of the chosen domains, compared exactly. The name list is broadcast:
    it is a caller's short list, not data."""
    spark = records.sparkSession
    chosen = spark.createDataFrame([(n,) for n in names], "name string")
    return records.join(F.broadcast(chosen), "name", "left_semi")


def domain_alert_lists(domain_alerts_df: DataFrame) -> DataFrame:
    """Nested view: per name, its alerts sorted by date then sha."""
    return domain_alerts_df.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("date", "sha", "alert_name", "customer"))).alias("_a")
    ).select(
        "name",
        F.transform(
            "_a", lambda a: F.struct(a["sha"].alias("sha"), a["date"].alias("date"),
                                     a["alert_name"].alias("name"), a["customer"].alias("customer"))
        ).alias("alerts"),
    )


def domain_ticket_lists(domain_tickets_df: DataFrame) -> DataFrame:
    """Nested view: per name, its ticket entries sorted by date, id, sha."""
    return domain_tickets_df.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("date", "id", "sha", "severity"))).alias("_t")
    ).select(
        "name",
        F.transform(
            "_t", lambda t: F.struct(t["id"].alias("id"), t["date"].alias("date"),
                                     t["severity"].alias("severity"), t["sha"].alias("sha"))
        ).alias("tickets"),
    )
