"""The labelled per-domain table with nested alert and ticket lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.expressions import host_class
from alertlens.operators import domains as dom
from alertlens.sources.blocklist import placeholder_alert

ALERT_LIST = "array<struct<sha: string, date: timestamp, name: string, customer: string>>"
TICKET_LIST = "array<struct<id: string, date: timestamp, severity: string, sha: string>>"

DOMAIN_COLUMNS = [
    "name", "subdomain", "domain", "tld", "host_class", "alerts", "tickets", "ioc_first_date", "enrichment_status",
]


def build_domain_table(
    domain_alerts_df: DataFrame,
    domain_tickets_df: DataFrame,
    blocklist: DataFrame | None,
    parts: DataFrame,
    status: DataFrame,
) -> DataFrame:
    """One row per alerted or blocklisted name that is not an IP address.

    ``blocklist`` has (name, ioc_first_date); ``parts`` is the suffix split;
    ``status`` the enrichment status per name. Every side is reduced to one
    row per name before the joins, so the joins are one-to-one.
    """
    alert_lists = dom.domain_alert_lists(domain_alerts_df)
    ticket_lists = dom.domain_ticket_lists(domain_tickets_df)
    base = alert_lists
    if blocklist is not None:
        base = base.join(blocklist.select("name", "ioc_first_date"), "name", "full_outer").select(
            "name",
            F.coalesce(F.col("alerts"), F.array(placeholder_alert(F.col("ioc_first_date")))).cast(ALERT_LIST).alias("alerts"),
            "ioc_first_date",
        )
    else:
        base = base.select("name", "alerts", F.lit(None).cast("timestamp").alias("ioc_first_date"))
    cls = host_class(F.col("name"))
    base = base.where(cls != "ip").withColumn("host_class", cls)
    out = (
        base.join(ticket_lists, "name", "left")
        .join(parts.select("name", "subdomain", "domain", "tld"), "name", "left")
        .join(status.select("name", F.col("status").alias("enrichment_status")), "name", "left")
    )
    return out.select(
        "name",
        "subdomain",
        "domain",
        "tld",
        "host_class",
        "alerts",
        F.coalesce(F.col("tickets"), F.array().cast(TICKET_LIST)).alias("tickets"),
        "ioc_first_date",
        "enrichment_status",
    )
