"""Alerts, incidents and hosts are made up for the tests."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from alertlens.operators import enrichment as enr
from alertlens.operators import reports as rp
from alertlens.plans import inputs
from alertlens.plans.store import Store
from alertlens.sources.store import KeyedTable, ReplacedTable

DAY = datetime(2024, 3, 1)


def export(spark, *alerts):
    return spark.createDataFrame([(a if isinstance(a, str) else json.dumps(a), DAY.replace(hour=h)) for h, a in enumerate(alerts)], "_raw string, _time timestamp")


def pages(spark, *incidents, at=DAY):
    rows = [(n, created, None, json.dumps({"severity": severity, "related_alerts": [{"alert_name": "blacklisted domain", "log_sha1": sha}]})) for n, created, severity, sha in incidents]
    kind = "fetched_at timestamp, page_offset long, result array<struct<number string, sys_created_on string, opened_at string, u_json string>>"
    return spark.createDataFrame([(at, 0, rows)], kind)


def test_loads_only_add_alerts_that_are_new(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first = export(spark, {"sha": "a", "dst": "one"}, {"sha": "a", "dst": "late"}, '{"sha": ', {"dst": "no sha"}, '{"sha": ')
    found = {r.sha: r.dst for r in store.load_alerts(first).collect()}
    assert found == {"a": "one"}
    assert sorted(r.reject_reason for r in store.rejected_alerts.read().collect()) == ["no string sha", "undecodable json", "undecodable json"]
    files = sorted(os.listdir(next((tmp_path / "alerts").iterdir())))
    store.load_alerts(first)
    assert {r.sha: r.dst for r in store.load_alerts(export(spark, {"sha": "a", "dst": "other"}, {"sha": "b", "dst": "two"})).collect()} == {"a": "one", "b": "two"}
    assert set(files) <= set(os.listdir(next((tmp_path / "alerts").iterdir())))
    assert store.rejected_alerts.read().count() == 3
    assert Store(spark, str(tmp_path)).alerts.read().count() == 2


def test_stored_rows_are_not_shuffled_to_find_new_ones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k", "k long, v string", buckets=4)
    table.insert_if_absent(spark.range(100).selectExpr("id as k", "'x' as v"), ["v"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = table.missing(spark.range(200).selectExpr("id as k", "'y' as v"))._jdf.queryExecution().executedPlan().toString()
        joined = table.missing(spark.range(200).selectExpr("id as k", "'y' as v")).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joined == 100 and plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_replacing_rows_leaves_other_partitions_alone(spark, tmp_path):
    table = ReplacedTable(spark, str(tmp_path), "id", "id string, v string", parts=8)
    table.upsert(spark.range(40).selectExpr("cast(id as string) id", "'old' as v"))
    files = lambda: {str(p) for p in tmp_path.rglob("*.parquet")}
    before = files()
    table.upsert(spark.createDataFrame([("7", "new"), ("99", "new")], "id string, v string"))
    found = {r.id: r.v for r in table.read().collect()}
    assert found == {str(i): "old" for i in range(40)} | {"7": "new", "99": "new"}
    assert 1 <= len({p.split("part=")[1].split("/")[0] for p in before - files()}) <= 2


def test_incidents_grow_and_tickets_are_replaced(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first = pages(spark, ("i1", "2024-02-01 00:00:00", "low", "a"), ("i2", "2024-02-03 00:00:00", "low", "b"))
    store.load_incidents(first)
    store.load_incidents(first)
    assert {r.id: (r.severity, r.shas) for r in store.load_tickets().collect()} == {"i1": ("low", ["a"]), "i2": ("low", ["b"])}
    later = pages(spark, ("i0", "2024-02-02 00:00:00", "low", "z"), ("i2", "2024-02-03 00:00:00", "high", "b"), ("i3", "2024-02-03 00:00:00", "high", "c"), at=DAY.replace(day=2))
    store.extend_incidents(later)
    store.extend_incidents(later)
    assert {r.id: r.severity for r in store.load_tickets().collect()} == {"i1": "low", "i2": "low", "i3": "high"}


def test_loads_set_their_own_fields_of_the_domain_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    feed = [("DOMAINNAME", "bad.example", "Event Published: 2024-02-08"), ("DOMAINNAME", "odd.example", "Event Published: soon")]
    store.merge_domains(spark.sql("select 'a.example' name, 'ok' enrichment_status"))
    store.load_indicators(spark.createDataFrame(feed, "identifier_type string, identifier string, description string"))
    store.merge_domains(spark.sql("select 'bad.example' name, '{}' report"))
    found = {r.name: (r.enrichment_status, len(r.alerts), r.tickets, r.report) for r in store.domains.read().collect()}
    assert found == {"a.example": ("ok", 0, [], None), "bad.example": (None, 1, [], "{}")}
    assert [r.identifier for r in store.rejected_indicators.read().collect()] == ["odd.example"]


def test_names_known_from_the_blocklist_alone_are_split(spark, tmp_path):
    alert = {"sha": "a", "name": "n", "timestamp": "1709251200.5", "dst": "www.seen.co.uk"}
    reply = lambda name: (name, None, DAY, '{"data": {"attributes": {}}}')
    tables = {
        "alert_exports": export(spark, alert),
        "incident_pages": pages(spark),
        "blocklist_feed": spark.createDataFrame([("DOMAINNAME", "cdn.bad.co.uk", "Event Published: 2024-02-08")], "identifier_type string, identifier string, description string"),
        "reputation_responses": spark.createDataFrame([reply("cdn.bad.co.uk"), reply("www.seen.co.uk")], "name string, endpoint string, fetched_at timestamp, body string"),
        "suffix_rules": spark.createDataFrame([("co.uk", "ICANN")], "rule string, section string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    table = inputs.domain_table(spark, str(tmp_path))
    assert {r.name: (r.subdomain, r.domain, r.tld) for r in table.collect()} == {"cdn.bad.co.uk": ("cdn", "bad.co.uk", "co.uk"), "www.seen.co.uk": ("www", "seen.co.uk", "co.uk")}
    assert {r.name: r.clean for r in inputs.clean(spark, str(tmp_path)).collect()} == {"cdn.bad.co.uk": True, "www.seen.co.uk": True}
    assert rp.pending_backfill(inputs.alerts(spark, str(tmp_path)), table).count() == 0
    assert enr.pending_enrichment(table, inputs.enrichment_status(spark, str(tmp_path))).count() == 0
