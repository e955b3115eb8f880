"""Hosts, hashes and votes here are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from alertlens.operators import evidence as ev

DAY = 86400


def items(spark, relation, attributes):
    """One host's items of a relation, as parsed from a reply."""
    rows = [("h.example", relation, slot, json.dumps(a)) for slot, a in enumerate(attributes)]
    df = spark.createDataFrame(rows, "name string, relation string, slot int, attrs string")
    return df.withColumn("attributes", F.parse_json("attrs")).drop("attrs")


def day(n):
    return dt.datetime(1970, 1, 1) + dt.timedelta(days=n)


def test_url_evidence_reads_tags_day_and_votes(spark):
    given = [{"url": "http://a/", "tags": ["x", "y"], "last_analysis_date": 3 * DAY + 5, "last_analysis_stats": {"malicious": 2, "harmless": 7}}, {}]
    a, b = ev.url_evidence(items(spark, "urls", given)).orderBy("slot").collect()
    assert (a.url, a.tags, a.analysis_day, a.malicious, a.harmless, a.undetected) == ("http://a/", "x y", day(3), 2, 7, None)
    assert (b.url, b.analysis_day, b.malicious) == (None, None, None)
    assert ev.url_evidence(items(spark, "siblings", given)).count() == 0


def test_top_urls_are_the_latest_then_the_worst(spark):
    given = [{"url": f"u{i}", "last_analysis_date": (i // 2) * DAY, "last_analysis_stats": {"malicious": i % 2}} for i in range(50)]
    given.append({"url": "undated", "last_analysis_stats": {"malicious": 99}})
    rows = ev.top_url_votes(ev.url_evidence(items(spark, "urls", given))).collect()
    assert len(rows) == 20 * len(ev.VOTES)
    ranked = {r["rank"]: r.url for r in rows}
    assert [ranked[i] for i in range(1, 21)] == [f"u{i}" for i in range(49, 29, -1)]
    assert {r.verdict: r.votes for r in rows if r["rank"] == 1} == {"harmless": None, "malicious": 1, "undetected": None}


def test_top_files_cut_their_type(spark):
    given = [{"sha256": f"s{i}", "magic": "m" * 90, "last_analysis_date": i * DAY} for i in range(12)]
    rows = ev.top_file_votes(ev.communicating_file_evidence(items(spark, "communicating_files", given))).collect()
    assert {r["rank"]: r.sha for r in rows} == {i + 1: f"s{11 - i}" for i in range(10)}
    assert {len(r.magic) for r in rows} == {60}


def test_top_siblings_and_resolutions_order_by_date(spark):
    given = [{"registrar": f"r{i}", "last_modification_date": i * DAY} for i in range(18)]
    rows = ev.top_siblings(ev.sibling_evidence(items(spark, "siblings", given))).orderBy("rank").collect()
    assert [r.registrar for r in rows] == [f"r{i}" for i in range(17, 2, -1)]
    given = [{"host_name": "h", "ip_address": f"192.0.2.{i}", "date": i % 3 * DAY} for i in range(30)] + [{"ip_address": "none"}]
    rows = ev.resolution_history(items(spark, "resolutions", given)).orderBy("position").collect()
    expected = [f"192.0.2.{i}" for d in (2, 1, 0) for i in range(30) if i % 3 == d] + ["none"]
    assert [r.ip_address for r in rows] == expected and [r.position for r in rows] == list(range(1, 32))
