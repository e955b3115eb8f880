import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from alertlens.functions.expressions import json_type
from alertlens.operators.ranking import positions_within, running_sums
from alertlens.plans import inputs


def test_positions_match_row_number_with_a_hot_key(spark):
    rows = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("h"), F.col("id") % 500)).alias("name"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("date"), F.col("id").alias("sha"), F.repeat(F.lit("x"), 20).alias("note"),
    )
    plain = rows.withColumn("position", F.row_number().over(Window.partitionBy("name").orderBy("date", "sha")))
    found = positions_within(rows, "name", ["date", "sha"])
    assert found.count() == 60000 and found.select(*plain.columns).exceptAll(plain).count() == 0


def test_running_sums_match_a_window(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("t"), (F.col("id") % 7).alias("n"))
    plain = rows.withColumn("cum_n", F.sum("n").over(Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)))
    found = running_sums(rows, [F.desc("t")], ["n"])
    assert found.count() == 5000 and found.select(*plain.columns).exceptAll(plain).count() == 0


def test_numbers_keep_the_form_they_were_written_in(spark):
    """The numbers are made up for the test."""
    texts = {"1708036534": "integer", "1708036534.0": "double", "1e9": "double", "-5.50": "double", "0.0": "double", "12345678901234567890": "integer", '"1"': "string"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.k for r in df.select("t", json_type(F.try_parse_json("t")).alias("k")).collect()} == texts


def test_new_files_are_seen_in_the_same_session(spark, small, tmp_path):
    landed = tmp_path / "alert_exports.parquet"
    landed.mkdir()
    rows = spark.read.parquet(f"{small}/alert_exports.parquet")
    rows.where("hash(_raw) % 4 = 0").coalesce(1).write.mode("append").parquet(str(landed))
    before = inputs.alerts(spark, str(tmp_path)).count()
    rows.where("hash(_raw) % 4 != 0").coalesce(1).write.mode("append").parquet(str(landed))
    assert before < inputs.alerts(spark, str(tmp_path)).count() == inputs.alerts(spark, small).count()
