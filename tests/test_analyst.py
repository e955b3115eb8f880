"""Hosts, alerts, tickets and analysts are made up for the tests."""

import itertools
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from alertlens.operators import analyst as an
from alertlens.operators import evaluate as ev
from alertlens.operators import features as fe
from alertlens.operators import networks as nw
from alertlens.plans import inputs, jobs

DAY = datetime(2024, 3, 1)
STORE = jobs.Store
at = lambda days: None if days is None else DAY + timedelta(days=days)
SOCS = [("one", ["a", "a", "b"]), ("one", ["c"]), (None, ["a"]), ("two", None), ("two", ["b", None])]


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_work_lists_put_the_most_suspicious_first(spark):
    alerts = table(spark, [("x", "a", at(1)), ("x", "b", at(2)), ("x", "z", at(9)), ("y", "b", at(3)), ("w", "c", at(4)), ("v", "a", at(5)), ("t", "a", at(1)), ("n", None, at(1))], "name string, customer string, date timestamp")
    labelled = table(spark, [(n, int(n == "t")) for n in "xywvtn"], "name string, ticket_label int")
    scores = table(spark, [("y", 0.9, "Malicious"), ("w", 0.2, "Benign")], "name string, score double, verdict string")
    found = an.triage_queue(table(spark, SOCS, "soc string, customers array<string>"), alerts, labelled, scores)
    rows = {(r.soc, r.position): (r.name, r.score, r.n_alerts, r.last_alert) for r in found.collect()}
    assert rows == {
        ("one", 1): ("y", 0.9, 1, at(3)), ("one", 2): ("w", 0.2, 1, at(4)), ("one", 3): ("v", None, 1, at(5)), ("one", 4): ("x", None, 2, at(2)),
        ("two", 1): ("y", 0.9, 1, at(3)), ("two", 2): ("x", None, 1, at(2)),
    }


def test_dossiers_join_stored_and_live_history(spark):
    history = "name string, sha string, date timestamp"
    stored = table(spark, [("x", "1", at(0)), ("x", "2", at(1))], history)
    live = table(spark, [("x", "1", at(9)), ("x", "3", at(2)), ("y", "4", None)], history)
    names = table(spark, [("x",), ("x",)], "name string")
    status = table(spark, [("x", "ok")], "name string, status string")
    votes = table(spark, [("x", "malicious", 3), ("x", "harmless", None)], "name string, verdict string, n long")
    reports = table(spark, [("x", 7)], "name string, n_items long")
    found = {r.name: r for r in an.domain_dossier(stored, live, names, names.limit(1), status, votes, reports).collect()}
    assert tuple(found["x"]) == ("x", 3, at(0), at(2), 24, 7, "fresh", 2, 1, "ok", 3, None, None, 7)
    assert tuple(found["y"]) == ("y", 1, None, None, None, 9, None, 0, 0, None, None, None, None, None)


def test_response_times_are_exact_percentiles(spark):
    rnd = random.Random(1)
    alerts = [(f"s{i}", rnd.choice("abcd"), at(rnd.randrange(60))) for i in range(80)] + [("undated", "a", None)]
    acks = [(s, d + timedelta(minutes=rnd.randrange(-50, 900), seconds=30)) for s, _, d in alerts[:80] if rnd.random() < 0.7 for _ in range(2)]
    found = an.soc_response_times(
        table(spark, SOCS, "soc string, customers array<string>"), table(spark, alerts, "sha string, customer string, date timestamp"), table(spark, acks, "sha string, date timestamp")
    ).collect()
    expected = {}
    for soc, customers in {"one": "abc", "two": "b"}.items():
        for sha, customer, date in alerts[:80]:
            if customer in customers:
                times = [a for s, a in acks if s == sha]
                expected.setdefault((soc, date.strftime("%Y-%m")), []).append((min(times) - date).total_seconds() / 60 if times else None)
    assert len(found) == len(expected)
    for r in found:
        all_times = expected[r.soc, r.month]
        times = sorted(t for t in all_times if t is not None)
        assert (r.n_alerts, r.n_acked) == (len(all_times), len(times))
        n = len(times)
        if n:
            assert abs(r.median_minutes - (times[(n - 1) // 2] + times[n // 2]) / 2) < 1e-9
            assert r.p90_minutes == next(t for i, t in enumerate(times, 1) if 10 * i >= 9 * n)


def test_exposure_of_customers_to_ticketed_domains(spark):
    domain_alerts = table(spark, [("x", "1", "a", at(0)), ("x", "2", "a", at(5)), ("x", "3", None, at(6)), ("x", "4", "b", at(1)), ("y", "1", "a", at(0))], "name string, sha string, customer string, date timestamp")
    tickets = table(spark, [("x", "t1", at(2)), ("x", "t2", at(1))], "name string, id string, date timestamp")
    entries = table(spark, [("x", "3"), ("x", "3"), ("x", "5")], "name string, sha string")
    alerts = table(spark, [("1", "a", "s"), ("2", "a", "s"), ("3", None, None), ("4", "b", "u"), ("5", "b", "u")], "sha string, customer string, src_ip string")
    found = {r.customer: tuple(r)[2:] for r in an.ticket_exposure(domain_alerts, tickets, entries, alerts).collect()}
    assert found == {"a": (at(1), False, 2, 1, 1, 1, at(5)), None: (at(1), True, 1, 1, 0, 0, at(6)), "b": (at(1), True, 1, 0, 1, 0, at(1))}


def test_refreshed_domains_equal_a_full_rebuild(spark, small, monkeypatch):
    stores = []
    monkeypatch.setattr(jobs, "Store", lambda *args: stores.append(STORE(*args)) or stores[-1])
    changes = jobs.domain_refresh(spark, small).collect()
    kept = stores[0].labelled.read()
    full = inputs.labelled(spark, small)
    assert kept.count() == full.count() and kept.select(full.columns).exceptAll(full).count() == 0
    assert changes and all(r.is_new or r.alerts_added or r.tickets_added or r.first_alert_moved for r in changes)
    again = stores[0].refresh_labelled(spark.read.parquet(f"{small}/alert_exports.parquet"), spark.read.parquet(f"{small}/incident_pages.parquet"))
    assert again.count() == 0


def test_neighbours_count_only_what_was_known(spark):
    rnd = random.Random(4)
    names = [f"n{i}" for i in range(25)]
    items = [(n, rnd.choice(["resolutions"] * 5 + ["urls"]), at(rnd.randrange(20)), '{"ip_address": "%s"}' % rnd.choice("pqr")) for n in names for _ in range(3)]
    items += [("n1", "resolutions", None, '{"ip_address": "p"}'), ("n1", "resolutions", at(0), '{"ip_address": 5}')]
    first = {n: at(rnd.randrange(20)) for n in names[:18]}
    tickets = [(n, at(rnd.randrange(20))) for n in names for _ in range(rnd.randrange(3))]
    rows = table(spark, items, "name string, relation string, clock timestamp, a string").select("name", "relation", "clock", F.parse_json("a").alias("attributes"))
    found = nw.address_neighbours(rows, table(spark, list(first.items()), "name string, alert_first_date timestamp"), table(spark, tickets, "name string, date timestamp"))
    arrived = {}
    for n, relation, clock, a in items:
        if relation == "resolutions" and clock and '"ip_address": "' in a:
            arrived[n, a[-3]] = min(clock, arrived.get((n, a[-3]), clock))
    expected = set()
    for (n, ip), when in arrived.items():
        if n in first and when < first[n]:
            others = [m for (m, p), t in arrived.items() if p == ip and m != n and t < first[n]]
            expected.add((n, ip, when, len(others), sum(any(t < first[n] for k, t in tickets if k == m) for m in others)))
    assert {tuple(r) for r in found.collect()} == expected and expected


def test_cases_join_tickets_through_chains(spark):
    chain = [(f"t{i:02}", at(i), "low" if i % 2 else None, [f"s{i}", f"s{i + 1}", f"s{i}"]) for i in random.Random(2).sample(range(40), 40)]
    rows = chain + [("u1", None, "low", ["q", "r"]), ("u0", at(3), "high", ["q"]), ("v", None, None, []), ("w", None, None, ["only"])]
    found = {r.id: tuple(r)[1:] for r in nw.ticket_cases(table(spark, rows, "id string, date timestamp, severity string, shas array<string>")).collect()}
    assert all(found[t[0]] == ("t00", 40, 41, at(0), at(39), 1) for t in chain)
    assert found["u1"] == found["u0"] == ("u0", 2, 2, at(3), at(3), 2)
    assert found["v"] == ("v", 1, 0, None, None, 0) and found["w"] == ("w", 1, 1, None, None, 0)


def test_lookalikes_are_one_typing_error_away(spark):
    labels = ["", "a", "ab", "ba", "abc", "acb", "bac", "cab", "abcd", "xbc", "aabc", "é"]

    def edits(a, b):
        swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
        losses = lambda x: {x[:i] + x[i + 1 :] for i in range(len(x))}
        changed = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return 0 if a == b else 1 if b in swaps or changed or a in losses(b) or b in losses(a) else None

    domains = [(f"{x}.{tld}", i % 3 != 1, None if i % 4 == 0 else float(i % 7)) for i, (x, tld) in enumerate(itertools.product(labels, ["com", "co.uk"]))]
    expected = {
        (d, e, edits(d.split(".")[0], e.split(".")[0]), r) for d, alerted, rank in domains for e, _, r in domains
        if alerted and d != e and r is not None and (rank is None or rank > r) and edits(d.split(".")[0], e.split(".")[0]) is not None
    }
    assert {tuple(r) for r in nw.lookalike_domains(table(spark, domains, "domain string, alerted boolean, rank double")).collect()} == expected


def test_drift_is_the_greatest_difference_of_shares(spark):
    rows = [("f", v, False) for v in (1.0, 2.0, 3.0, 4.0, None)] + [("f", v, True) for v in (3.0, 4.0)] + [("g", 1.0, False), ("h", None, True), ("h", 2.0, True), ("h", 1.0, False)]
    values = table(spark, rows, "feature string, value double, is_new boolean").withColumn("stat", F.lit("value"))
    found = {r.feature: tuple(r)[2:] for r in ev.feature_drift(values).collect()}
    assert {k: tuple(x if x is None else round(x, 9) for x in v) for k, v in found.items()} == {
        "f": (4, 2, 0.2, 0.0, 0.5), "g": (1, 0, 0.0, None, None), "h": (1, 1, 0.0, 0.5, 1.0),
    }


def test_report_numbers_cover_every_ranking(spark):
    prefix = "vt.domain.data.attributes."
    texts = [
        ("x", '{"reputation": -3, "last_analysis_stats": {"harmless": 5, "malicious": "2"}, "popularity_ranks": {"Big List, 1": {"rank": 12}}}'),
        ("y", '{"popularity_ranks": {"other": {"rank": "first"}}}'), ("z", "{}"),
    ]
    attrs = table(spark, texts, "name string, a string").select("name", F.parse_json("a").alias("attributes"))
    found = {(r.name, r.feature.removeprefix(prefix)): r.value for r in fe.domain_report_numbers(attrs).collect()}
    assert len(found) == 3 * 8
    assert {k: v for k, v in found.items() if v is not None} == {
        ("x", "reputation"): -3.0, ("x", "last_analysis_stats.harmless"): 5.0, ("x", "popularity_ranks.Big List, 1.rank"): 12.0,
    }
