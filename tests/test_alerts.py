import datetime as dt

from pyspark.sql import functions as F

from alertlens.sources import alerts as al


def _raw(spark, rows):
    return spark.createDataFrame(rows, "_raw string, _time timestamp")


T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
T1 = dt.datetime(2024, 3, 2, 12, 0, 0)


def test_timestamp_types_dates_and_errors(spark):
    # Made-up alert rows covering each timestamp shape and broken JSON.
    rows = [
        ('{"sha": "a", "name": "n", "timestamp": "1.5"}', T0),
        ('{"sha": "b", "name": "n", "timestamp": 1.5}', T0),
        ('{"sha": "c", "name": "n", "timestamp": 1}', T0),
        ('{"sha": "d", "name": "n"}', T0),
        ('{"sha": "e", "name": "n", "timestamp": null}', T0),
        ('{"sha": "f", "name": "n", "timestamp": "junk"}', T0),
        ('{"sha": "g", "name": "n", "timestamp": "1708036534.9256919"}', T0),
        ('{"sha": "h", "name": "n", "timestamp', T0),
        ('{"name": "no sha"}', T0),
        ('[1, 2]', T0),
    ]
    parsed = al.parse_alert_exports(_raw(spark, rows))
    stored = {r["sha"]: r for r in al.stored_alerts(parsed).collect()}
    assert set(stored) == set("abcdefg")
    assert stored["a"]["timestamp_type"] == "string" and stored["b"]["timestamp_type"] == "double"
    assert stored["c"]["timestamp_type"] == "integer"
    assert stored["d"]["timestamp_type"] == "missing" and stored["e"]["timestamp_type"] == "null"
    assert stored["a"]["date"] == dt.datetime(1970, 1, 1, 0, 0, 1, 500000)
    assert stored["c"]["date"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    # Truncated, not rounded, to microseconds.
    assert stored["g"]["date"].microsecond == 925691
    assert stored["d"]["error_message"] == "timestamp not found"
    assert stored["f"]["error_message"] == "timestamp not a number"
    assert stored["a"]["error_type"] is None
    reasons = sorted(r["reject_reason"] for r in al.quarantined_alerts(parsed).collect())
    assert reasons == ["no string sha", "not a json object", "undecodable json"]
    valid = {r["sha"]: (r["valid"], r["reason"]) for r in al.valid_alerts(al.stored_alerts(parsed)).collect()}
    assert valid["a"] == (True, None) and valid["b"] == (True, None)
    assert valid["c"] == (False, "timestamp type") and valid["d"] == (False, "timestamp type")
    assert valid["f"] == (False, "date")


def test_host_lists(spark):
    df = spark.createDataFrame(
        [("a.com,,b.com", "d"), ("N/A", "d"), (None, "d"), ("", "d"), ("a.com, b.com", "d"), (None, None)],
        "u string, dst string",
    )
    got = [r["h"] for r in df.select(al.hosts_array(F.col("dst"), F.col("u")).alias("h")).collect()]
    assert got == [["a.com", "b.com"], ["d"], ["d"], [], ["a.com", " b.com"], []]


def test_one_alert_per_sha_earliest_time_wins(spark):
    rows = [
        ('{"sha": "x", "name": "late", "timestamp": "2"}', T1),
        ('{"sha": "x", "name": "early", "timestamp": "1"}', T0),
        ('{"sha": "x", "name": "early", "timestamp": "1"}', T0),
    ]
    out = al.load_alert_exports(_raw(spark, rows)).collect()
    assert len(out) == 1 and out[0]["name"] == "early"


def test_month_end_slices_cover_the_range(spark):
    s = al.month_end_slices(spark, "2024-01-01 00:00:00", "2024-07-01 00:00:00").orderBy("slice_start").collect()
    assert s[0]["slice_start"] == dt.datetime(2024, 1, 1)
    assert s[-1]["slice_end"] == dt.datetime(2024, 7, 1)
    for a, b in zip(s, s[1:]):
        assert a["slice_end"] == b["slice_start"]
    assert dt.datetime(2024, 2, 29) in [r["slice_start"] for r in s]


def test_filters_on_parsed_alerts_do_not_parse_the_text_again(spark):
    raw = spark.range(1).selectExpr("cast(id as string) as _raw", "timestamp'2024-01-01' as _time")
    plan = al.stored_alerts(al.parse_alert_exports(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("parsejson") == 1


def test_fields_of_an_alert_are_found_in_one_pass(spark):
    raw = spark.range(1).selectExpr("cast(id as string) as _raw", "timestamp'2024-01-01' as _time")
    plan = al.parse_alert_exports(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("variantget(v#") == 1
