"""Loads into a store: tables of alerts, incidents, tickets and domains that grow from load to load.

A load can be repeated, or resumed after a stop, without changing what it stored
before. Rows that can't be used are set aside in tables of their own, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.operators import analyst as an
from alertlens.operators import domains as dom
from alertlens.operators.domain_table import ALERT_LIST, TICKET_LIST
from alertlens.session import materialize
from alertlens.sources import alerts as al
from alertlens.sources import blocklist as bl
from alertlens.sources import incidents as inc
from alertlens.sources.store import KeyedTable, ReplacedTable, VersionedTable, upsert_merge

_ALERTS = (
    "sha string, name string, customer string, filter string, timestamp_type string, date timestamp, dst string, dst_ip string, "
    "dest_host_uniq string, hosts_array array<string>, error_type string, error_message string, indexed_at timestamp"
)
_INCIDENTS = (
    "number string, created_at timestamp, opened_at timestamp, u_json_valid boolean, severity string, reference_id string, "
    f"n_related int, fetched_at timestamp, related_alerts {inc.RELATED_SCHEMA}"
)
_LABELLED = (
    "name string, n_alerts bigint, alert_first_sha string, alert_first_date timestamp, alert_first_name string, n_tickets bigint, "
    "ticket_label int, ticket_first_id string, ticket_first_date timestamp, ticket_first_severity string"
)
#: What the domain table holds of a name; loads set the fields that they know.
_DOMAIN = f"name string, alerts {ALERT_LIST}, tickets {TICKET_LIST}, ioc_first_date timestamp, enrichment_status string, enrichment_error string, report string"


class Store:
    """The tables of one store, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.alerts = KeyedTable(spark, f"{root}/alerts", "sha", _ALERTS)
        self.incidents = KeyedTable(spark, f"{root}/incidents", "number", _INCIDENTS)
        self.tickets = ReplacedTable(spark, f"{root}/tickets", "id", "id string, date timestamp, severity string, shas array<string>")
        self.predictions = ReplacedTable(spark, f"{root}/predictions", "name", "name string, score double, verdict string, log_odds double, threshold double")
        self.labelled = ReplacedTable(spark, f"{root}/labelled", "name", _LABELLED)
        self.domains = VersionedTable(spark, f"{root}/domains")
        self.rejected_alerts = KeyedTable(spark, f"{root}/rejected_alerts", "digest", "digest string, _raw string, _time timestamp, reject_reason string")
        self.rejected_indicators = KeyedTable(spark, f"{root}/rejected_indicators", "digest", "digest string, identifier_type string, identifier string, description string, reject_reason string")

    def load_alerts(self, raw: DataFrame) -> DataFrame:
        """Store the alerts of landed export rows, and set aside the rows that hold none."""
        parsed = al.parse_alert_exports(raw)
        self.alerts.insert_if_absent(parsed.where(F.col("reject_reason").isNull()), ["_time", "_raw"])
        digest = F.md5(F.concat_ws("\n", F.col("_time").cast("string"), "_raw")).alias("digest")
        self.rejected_alerts.insert_if_absent(al.quarantined_alerts(parsed).select("*", digest), ["_time"])
        return self.alerts.read()

    def load_incidents(self, pages: DataFrame) -> DataFrame:
        """Store the incidents of fetched pages."""
        self.incidents.insert_if_absent(inc.load_incidents(pages, keep_related=True), ["fetched_at"])
        return self.incidents.read()

    def extend_incidents(self, pages: DataFrame) -> None:
        """Store the incidents of a later fetch that were created since the newest stored one."""
        newer = inc.incremental_incidents(self.incidents.read(), inc.load_incidents(pages, keep_related=True))
        self.incidents.insert_if_absent(newer, ["fetched_at"])

    def load_tickets(self) -> DataFrame:
        """Derive tickets from the stored incidents; they replace those of the same id."""
        self.tickets.upsert(inc.derive_tickets(self.incidents.read()))
        return self.tickets.read()

    def refresh_labelled(self, raw: DataFrame, pages: DataFrame) -> DataFrame:
        """Load newly landed alerts and incidents, and bring the labelled domains up to date.

        Only domains that a new alert names, or whose alerts a new incident or an old
        ticket now lists, are computed again. Returns what changed; the others stay as
        stored. Loading the same rows again changes nothing.
        """
        new_alerts = materialize(self.alerts.missing(al.load_alert_exports(raw)), "new-alerts")
        new_incidents = materialize(self.incidents.missing(inc.load_incidents(pages, keep_related=True)), "new-incidents")
        self.load_alerts(raw)
        self.load_incidents(pages)
        self.load_tickets()
        alerts, tickets = self.alerts.read(), inc.only_valid_tickets(self.tickets.read())
        reported = inc.derive_tickets(new_incidents).select(F.explode("shas").alias("sha")).distinct()
        touched = new_alerts.select("hosts_array").union(alerts.join(reported, "sha", "left_semi").select("hosts_array"))
        names = materialize(touched.select(F.explode("hosts_array").alias("name")).distinct(), "touched")
        found = dom.domain_alerts(al.only_valid_alerts(alerts)).join(names, "name", "left_semi")
        linked = dom.ticket_alert_hosts(tickets, alerts).join(names.withColumnRenamed("name", "host"), "host", "left_semi")
        labelled = materialize(dom.labelled_domains(found, dom.domain_tickets(linked, found)), "labelled")
        changes = materialize(an.changed_domains(self.labelled.read(), labelled), "changes")
        self.labelled.upsert(labelled.join(changes.select("name"), "name", "left_semi"))
        return changes

    def load_indicators(self, feed: DataFrame) -> DataFrame:
        """Give blocklisted names their first date in the domain table, and set aside rows without a readable date."""
        digest = F.md5(F.concat_ws("\n", *bl.FEED_KEY)).alias("digest")
        rejected = bl.blocklist_quarantine(feed).select("*", digest, F.lit("no readable date").alias("reject_reason"))
        self.rejected_indicators.insert_if_absent(rejected, ["digest"])
        return self.merge_domains(bl.blocklist_names(feed))

    def merge_domains(self, batch: DataFrame) -> DataFrame:
        """Set the fields of ``batch`` (``name`` and others) in the domain table, as a new version.

        New names get a placeholder alert if they come from the blocklist, no alerts
        otherwise, and no tickets.
        """
        known = self.domains.read() if self.domains.exists() else self.spark.createDataFrame([], _DOMAIN)
        defaults = {"alerts": F.array().cast(ALERT_LIST), "tickets": F.array().cast(TICKET_LIST)}
        if "ioc_first_date" in batch.columns:
            defaults["alerts"] = F.array(bl.placeholder_alert(F.col("_new_ioc_first_date"))).cast(ALERT_LIST)
        return self.domains.write(upsert_merge(known, batch, ["name"], defaults))
