"""Hosts, alerts, features and scores are made up for the tests."""

import itertools
import json
from datetime import datetime, timedelta

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from alertlens.streaming import scoring as sc

NOON = datetime(2024, 3, 2, 12)
REQUEST = "name string, sha string, requested_at timestamp"
hours = lambda n: NOON + timedelta(hours=n)


def message(i, arrived, sha, dst):
    data = {"sha": sha, "dst": dst, "name": "blacklisted domain", "customer": "c", "timestamp": 1708036534.5}
    return (i, hours(arrived), "alert", sha, json.dumps(data))


def test_features_are_kept_for_a_day_across_batches_and_restarts(spark, tmp_path):
    landed = str(tmp_path / "in")
    computed = spark.createDataFrame([("a.example", "new")], "name string, x_domain string")
    computed = computed.withColumn("x_domain", F.lit('{"f": 1}'))
    cache = spark.createDataFrame([("A.example", hours(-1), '{"f": 0}'), ("a.example", hours(60), '{"f": 5}'), ("b.example", None, "{}")], "name string, last_analysis timestamp, x_domain string")
    for batch in ([("a.example", "s1", 0), ("c.example", "t1", 0), ("a.example", "s2", 24)], [("a.example", "s3", 47), ("a.example", "s4", 49), ("c.example", "t2", 1)], [("a.example", "s5", 61)]):
        spark.createDataFrame([(n, s, hours(h)) for n, s, h in batch], REQUEST).coalesce(1).write.mode("append").parquet(landed)
        sc.run_scoring(sc.with_kept_features(spark.readStream.schema(REQUEST).parquet(landed), computed, cache), str(tmp_path))
    found = {r.sha: (r.source, r.last_analysis, r.x_domain) for r in spark.read.parquet(str(tmp_path / "requests")).collect()}
    assert found == {
        "s1": ("cache", hours(-1), '{"f": 0}'), "s2": ("recompute", hours(24), '{"f": 1}'), "s3": ("cache", hours(24), '{"f": 1}'),
        "s4": ("recompute", hours(49), '{"f": 1}'), "s5": ("cache", hours(60), '{"f": 5}'),
        "t1": ("recompute", hours(0), None), "t2": ("recompute", hours(1), None),
    }
