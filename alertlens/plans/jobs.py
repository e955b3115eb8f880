"""Jobs over a folder of landed exports. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.functions.expressions import number, variant_string
from alertlens.operators import analyst as an
from alertlens.operators import domains as dom
from alertlens.operators import enrichment as enr
from alertlens.operators import evidence as ev
from alertlens.operators import networks as nw
from alertlens.operators import reports as rp
from alertlens.operators import signals
from alertlens.operators.domain_table import TICKET_LIST
from alertlens.plans import inputs
from alertlens.plans.store import Store
from alertlens.session import scratch_path, shared_dir, temporary_folder
from alertlens.sources import alerts as al
from alertlens.sources import blocklist as bl
from alertlens.sources import incidents as inc
from alertlens.sources import incremental as incr
from alertlens.sources import reputation as rep
from alertlens.sources.raw import read_table
from alertlens.sources.store import VersionedTable, upsert_merge

# ---------------------------------------------------------------- alerts


def load_alert_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed alerts, one per sha, with date, host list and export error; set aside other rows."""
    return inputs.alerts(spark, data_dir)


def alert_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed alert rows that the load set aside, with the reason."""
    inputs.alerts(spark, data_dir)
    return inputs.store(spark, data_dir).rejected_alerts.read().drop("digest")


def valid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.valid_alerts(inputs.alerts(spark, data_dir)).select("sha", "valid", "reason")


def search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.search_alerts(inputs.alerts(spark, data_dir, keep_raw=True))


def alert_month_slices(
    spark: SparkSession, data_dir: str, start: str = "2024-01-01 00:00:00", end: str = "2024-07-01 00:00:00"
) -> DataFrame:
    return al.alert_month_slices(inputs.alerts(spark, data_dir), start, end)


# ---------------------------------------------------------------- incidents and tickets


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fetched incidents, one per number."""
    return inputs.incidents(spark, data_dir).drop("related_alerts")


def incident_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.incident_listing(inputs.incidents(spark, data_dir))


def derive_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tickets that follow from the stored incidents, replacing those of the same id."""
    return inputs.tickets(spark, data_dir)


def valid_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.valid_tickets(inputs.tickets(spark, data_dir)).select("id", "valid")


# ---------------------------------------------------------------- domains


def build_domain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each host its alerts, and merge them into the stored domain table."""
    found = inputs.domain_alerts(spark, data_dir)
    inputs.store(spark, data_dir).merge_domains(dom.domain_alert_lists(found))
    return found


def tickets_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.ticket_hosts(spark, data_dir)


def build_domain_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.domain_tickets(spark, data_dir)


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.labelled(spark, data_dir)


def domain_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return dom.domain_freshness(inputs.domain_alerts(spark, data_dir))


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return dom.alert_timeline(inputs.domain_alerts(spark, data_dir))


def distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return dom.distinct_tickets(inputs.domain_tickets(spark, data_dir))


def ticket_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two tickets about the same domain carry the same severity."""
    return signals.ticket_agreement(dom.distinct_tickets(inputs.domain_tickets(spark, data_dir)))


def signature_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, domains and tickets of each alert signature."""
    alerts = al.only_valid_alerts(inputs.alerts(spark, data_dir))
    tickets = inc.only_valid_tickets(inputs.tickets(spark, data_dir))
    return signals.signature_yield(alerts, inputs.domain_alerts(spark, data_dir), tickets)


def indicator_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts that name a domain or address of the threat feed."""
    feed = bl.feed_dates(read_table(spark, data_dir, "blocklist_feed"), ("DOMAINNAME", "IPV4"))
    return signals.indicator_sightings(feed, inputs.alerts(spark, data_dir))


def ticket_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticketed domain and customer: is the customer covered, and did the traffic go on after the first ticket?"""
    raw = inputs.alerts(spark, data_dir, keep_raw=True)
    alerts = raw.select("sha", "customer", variant_string(F.try_parse_json("_raw"), "$.src_ip").alias("src_ip"))
    tickets = inputs.domain_tickets(spark, data_dir)
    return an.ticket_exposure(inputs.domain_alerts(spark, data_dir), dom.distinct_tickets(tickets), tickets, alerts)


def ticket_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets that report the same alerts, grouped into cases."""
    return nw.ticket_cases(inputs.tickets(spark, data_dir))


def address_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who else was at the addresses of each domain before its first alert."""
    tickets = dom.distinct_tickets(inputs.domain_tickets(spark, data_dir))
    return nw.address_neighbours(inputs.items(spark, data_dir), inputs.labelled(spark, data_dir), tickets)


def lookalike_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerted domains whose names imitate better ranked ones."""
    ranks = F.map_values(F.try_variant_get(F.col("attributes"), "$.popularity_ranks", "map<string, variant>"))
    best = F.array_min(F.transform(ranks, lambda r: number(F.variant_get(r, "$.rank", "variant"))))
    ranked = enr.domain_reply_attributes(inputs.replies(spark, data_dir)).select("name", best.alias("rank"))
    alerted = inputs.labelled(spark, data_dir).select("name", F.lit(True).alias("alerted"))
    lower = F.translate("domain", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    names = inputs.domain_table(spark, data_dir).select("name", lower.alias("domain")).where("domain != ''")
    domains = names.join(ranked, "name", "left").join(alerted, "name", "left").groupBy("domain").agg(
        F.min("rank").alias("rank"), F.coalesce(F.max("alerted"), F.lit(False)).alias("alerted")
    )
    return nw.lookalike_domains(domains)


def domain_refresh(
    spark: SparkSession, data_dir: str, alerts_since: str = "2024-06-01 00:00:00", incidents_since: str = "2024-07-05 00:00:00"
) -> DataFrame:
    """Store what landed before these times, load the rest, and return the labelled domains that this changed."""
    raw, pages = read_table(spark, data_dir, "alert_exports"), read_table(spark, data_dir, "incident_pages")
    late_alert, late_page = F.col("_time") >= F.to_timestamp(F.lit(alerts_since)), F.col("fetched_at") >= F.to_timestamp(F.lit(incidents_since))
    store = Store(spark, temporary_folder(spark, "refresh"))
    store.refresh_labelled(raw.where(~late_alert), pages.where(~late_page))
    return store.refresh_labelled(raw.where(late_alert), pages.where(late_page))


def soc_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "socs").select("soc", "customers")


# ---------------------------------------------------------------- hosts, blocklist and the domain table


def screen_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.host_classes(spark, data_dir)


def split_domain_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.domain_parts(spark, data_dir)


def parse_blocklist_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.parse_descriptions(read_table(spark, data_dir, "blocklist_feed"))


def load_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the blocklisted names to the stored domain table; tell which are new."""
    feed = read_table(spark, data_dir, "blocklist_feed")
    inputs.store(spark, data_dir).load_indicators(feed)
    return bl.load_blocklist(feed, inputs.domain_alerts(spark, data_dir))


def build_domain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the domain table and write it as a new complete version under the shared folder."""
    table = VersionedTable(spark, f"{shared_dir(spark)}/domains")
    return table.write(inputs.domain_table(spark, data_dir))


# ---------------------------------------------------------------- reputation


def classify_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each looked-up name's replies, and record status and error in the stored domain table."""
    found = inputs.enrichment_status(spark, data_dir)
    batch = found.select("name", F.col("status").alias("enrichment_status"), F.col("error_code").alias("enrichment_error"))
    inputs.store(spark, data_dir).merge_domains(batch)
    return found


def sanitize_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.sanitize_json_keys(read_table(spark, data_dir, "reputation_responses"))


def assemble_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each name's replies into one report, and attach it to the stored domain table."""
    found = inputs.reports(spark, data_dir)
    inputs.store(spark, data_dir).merge_domains(found.select("name", "report"))
    return found


def relation_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.items(spark, data_dir).drop("attributes")


def point_in_time_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.point_in_time(spark, data_dir).select("name", "relation", "slot", "clock", "alert_first_date")


def plan_enrichment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.pending_enrichment(inputs.domain_table(spark, data_dir), inputs.enrichment_status(spark, data_dir))


def clean_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.clean(spark, data_dir)


def vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.vote_shares(inputs.replies(spark, data_dir), inputs.enrichment_status(spark, data_dir))


def concat_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.concat_tags(inputs.items(spark, data_dir))


# ---------------------------------------------------------------- evidence tables


def url_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.url_evidence(inputs.items(spark, data_dir))


def communicating_file_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.communicating_file_evidence(inputs.items(spark, data_dir))


def downloaded_file_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.downloaded_file_evidence(inputs.items(spark, data_dir))


def sibling_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.sibling_evidence(inputs.items(spark, data_dir))


def whois_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.whois_evidence(inputs.items(spark, data_dir))


def resolution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.resolution_history(inputs.items(spark, data_dir))


def top_url_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.top_url_votes(ev.url_evidence(inputs.items(spark, data_dir)))


def top_file_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.top_file_votes(ev.communicating_file_evidence(inputs.items(spark, data_dir)))


def top_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.top_siblings(ev.sibling_evidence(inputs.items(spark, data_dir)))


# ---------------------------------------------------------------- monitoring and incremental loads


def validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = (
        rp.validity_counts("domains", inputs.clean(spark, data_dir), "clean")
        .unionByName(rp.validity_counts("alerts", al.valid_alerts(inputs.alerts(spark, data_dir)), "valid"))
        .unionByName(rp.validity_counts("tickets", inc.valid_tickets(inputs.tickets(spark, data_dir)), "valid"))
    )
    return rp.validity_report(counts)


def staleness_report(spark: SparkSession, data_dir: str, as_of: str = "2024-07-31 00:00:00") -> DataFrame:
    return rp.staleness("alerts", inputs.alerts(spark, data_dir), as_of).unionByName(
        rp.staleness("tickets", inputs.tickets(spark, data_dir), as_of)
    )


def load_audit(spark: SparkSession, data_dir: str, previous_load: str = "2024-06-01 00:00:00") -> DataFrame:
    """Audit the load of export rows indexed since ``previous_load`` against the state before it.

    Of each alert, the row indexed first is stored, so the stored alerts indexed
    before that time are the state before; the export isn't read again.
    """
    alerts = inputs.alerts(spark, data_dir)
    before = F.col("indexed_at") < F.to_timestamp(F.lit(previous_load))
    named, linked = al.only_valid_alerts(alerts), inputs.ticket_hosts(spark, data_dir)

    def counts(state: F.Column) -> dict[str, DataFrame]:
        found = dom.domain_alerts(named.where(state))
        tickets = dom.domain_tickets(linked.join(alerts.where(state).select("sha"), "sha", "left_semi"), found)
        return {
            "alerts": rp.count_rows(alerts.where(state)),
            "domains": rp.count_rows(dom.domain_names(found)),
            "ticketed": rp.count_rows(tickets.select("name").distinct()),
        }

    names = dom.domain_names(inputs.domain_alerts(spark, data_dir))
    kept = rp.ticket_join_keeps_rows(names, dom.domain_ticket_lists(inputs.domain_tickets(spark, data_dir)))
    return rp.load_audit(counts(before), counts(F.lit(True)), kept)


def pending_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.pending_backfill(inputs.alerts(spark, data_dir), inputs.domain_table(spark, data_dir))


def soc_alert_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.soc_alert_overview(
        read_table(spark, data_dir, "socs"),
        al.only_valid_alerts(inputs.alerts(spark, data_dir)),
        inputs.domain_alerts(spark, data_dir),
        inputs.labelled(spark, data_dir),
    )


def incremental_incidents(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-05 00:00:00") -> DataFrame:
    """Store the fetches made before ``cutoff``, extend the store by the later ones, and return what these added."""
    pages = read_table(spark, data_dir, "incident_pages")
    later = F.col("fetched_at") >= F.to_timestamp(F.lit(cutoff))
    store = Store(spark, temporary_folder(spark, "incidents"))
    store.load_incidents(pages.where(~later))
    store.extend_incidents(pages.where(later))
    return store.incidents.read().where(later).select("number", "created_at", "severity")


def incremental_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export month by month into a new store under the shared folder."""
    store = scratch_path(spark, "alert-store")
    loaded = incr.incremental_alert_load(spark, read_table(spark, data_dir, "alert_exports"), store)
    return loaded.select("sha", "date", "dst", "hosts_array", "indexed_at", "slice_month")


def upsert_domain_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the blocklist's (name, ioc_first_date) batch into the domain table built without it."""
    target = inputs.domain_table(spark, data_dir, with_blocklist=False)
    incoming = inputs.blocklist_names(spark, data_dir)
    merged = upsert_merge(
        target,
        incoming,
        ["name"],
        defaults={
            "alerts": F.array(bl.placeholder_alert(F.col("_new_ioc_first_date"))),
            "tickets": F.array().cast(TICKET_LIST),
        },
    )
    written = VersionedTable(spark, scratch_path(spark, "domains-merge")).write(merged)
    return written.select(
        "name",
        "ioc_first_date",
        F.size("alerts").cast("int").alias("n_alerts"),
        F.size("tickets").cast("int").alias("n_ticket_entries"),
        "tld",
    )
