"""Shared sub-plans over a folder of landed exports.

Each function builds a lazy plan; jobs compose them, and Catalyst prunes
the columns and pushes the filters each job does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.operators import domain_table as dt
from alertlens.operators import domains as dom
from alertlens.operators import enrichment as enr
from alertlens.operators import hosts
from alertlens.sources import blocklist as bl
from alertlens.sources import reputation as rep
from alertlens.sources import alerts as al
from alertlens.sources import incidents as inc
from alertlens.sources.raw import landed_version, read_table
from alertlens.session import materialize, temporary_folder
from alertlens.plans.store import Store

_STAGES: dict[tuple, DataFrame] = {}


_STORES: dict[tuple, Store] = {}


def store(spark: SparkSession, data_dir: str) -> Store:
    """The session's store for the present state of a data folder."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), landed_version(spark, data_dir))
    if key not in _STORES:
        _STORES[key] = Store(spark, temporary_folder(spark, "store"))
    return _STORES[key]


def staged(spark: SparkSession, data_dir: str, label: str, build, write: bool = True) -> DataFrame:
    """Build a shared intermediate once per session and state of the data folder,
    write it under the shared folder, and read it back.

    Writing cuts the lineage (an executor lost later recomputes from the
    written table, not from the raw exports) and lets every job that needs
    the intermediate scan it instead of re-deriving it. Without ``write``, what
    ``build`` returns is such a table already.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), landed_version(spark, data_dir), label)
    if key not in _STAGES:
        _STAGES[key] = materialize(build(), f"stage-{label}") if write else build()
    return _STAGES[key]


def forget_stages() -> None:
    """Build the shared intermediates anew from now on."""
    _STAGES.clear()
    _STORES.clear()


def alerts(spark: SparkSession, data_dir: str, keep_raw: bool = False) -> DataFrame:
    """Stored alerts: one per sha. With ``keep_raw``, they come from the export again, with their text."""
    if keep_raw:
        return al.stored_alerts(al.parse_alert_exports(read_table(spark, data_dir, "alert_exports")), keep_raw=True)
    return staged(
        spark, data_dir, "alerts",
        lambda: store(spark, data_dir).load_alerts(read_table(spark, data_dir, "alert_exports")), write=False,
    )


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored incidents: one per number."""
    return staged(
        spark, data_dir, "incidents",
        lambda: store(spark, data_dir).load_incidents(read_table(spark, data_dir, "incident_pages")), write=False,
    )


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tickets, derived from the stored incidents."""

    def build() -> DataFrame:
        incidents(spark, data_dir)
        return store(spark, data_dir).load_tickets()

    return staged(spark, data_dir, "tickets", build, write=False)


def domain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir, "domain_alerts", lambda: dom.domain_alerts(al.only_valid_alerts(alerts(spark, data_dir))))


def ticket_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dom.ticket_alert_hosts(inc.only_valid_tickets(tickets(spark, data_dir)), alerts(spark, data_dir))


def domain_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(
        spark, data_dir, "domain_tickets",
        lambda: dom.domain_tickets(ticket_hosts(spark, data_dir), domain_alerts(spark, data_dir)),
    )


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(
        spark, data_dir, "labelled",
        lambda: dom.labelled_domains(domain_alerts(spark, data_dir), domain_tickets(spark, data_dir)),
    )


# ---------------------------------------------------------------- reputation and the domain table


def replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reply per (name, endpoint), parsed."""
    return staged(spark, data_dir, "replies", lambda: rep.latest_replies(read_table(spark, data_dir, "reputation_responses")))


def enrichment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir, "status", lambda: rep.classify_enrichment(replies(spark, data_dir)))


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reputation report per name with a usable domain reply."""
    return staged(spark, data_dir, "reports", lambda: rep.assemble_reports(replies(spark, data_dir), enrichment_status(spark, data_dir)))


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir, "items", lambda: rep.relation_items(replies(spark, data_dir)))


def point_in_time(spark: SparkSession, data_dir: str, on_missing: str = "keep_list") -> DataFrame:
    return staged(
        spark, data_dir, f"pit_{on_missing}",
        lambda: enr.point_in_time_items(items(spark, data_dir), labelled(spark, data_dir), on_missing=on_missing),
    )


def host_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hosts.screen_hosts(domain_alerts(spark, data_dir))


def domain_parts(spark: SparkSession, data_dir: str, include_private: bool = False, with_blocklist: bool = False) -> DataFrame:
    """Parts of all valid alerted names, and of blocklisted ones if wanted."""

    def build():
        names = domain_alerts(spark, data_dir).select("name")
        if with_blocklist:
            names = names.union(blocklist_names(spark, data_dir).select("name"))
        valid = hosts.screen_hosts(names).where(F.col("host_class") == "valid")
        return hosts.split_domain_parts(valid, read_table(spark, data_dir, "suffix_rules"), include_private)

    return staged(spark, data_dir, f"parts_{include_private}_{with_blocklist}", build)


def blocklist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.blocklist_names(read_table(spark, data_dir, "blocklist_feed"))


def domain_table(spark: SparkSession, data_dir: str, with_blocklist: bool = True) -> DataFrame:
    return dt.build_domain_table(
        domain_alerts(spark, data_dir),
        domain_tickets(spark, data_dir),
        blocklist_names(spark, data_dir) if with_blocklist else None,
        domain_parts(spark, data_dir, with_blocklist=with_blocklist),
        enrichment_status(spark, data_dir),
    )


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.clean_domains(domain_table(spark, data_dir), enrichment_status(spark, data_dir))
