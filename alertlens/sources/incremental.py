"""Month-by-month, resumable alert loading into an append-only store.

Each calendar month of ``_time`` is one slice. A slice is parsed like the
full load, reduced to one row per sha, and only shas not yet stored are
written, as the partition folder ``slice_month=yyyy-MM``. A slice folder
is complete once the writer's ``_SUCCESS`` marker exists, so a restart skips
finished slices and redoes an interrupted one from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.sources import alerts as al


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_slices(spark: SparkSession, store: str) -> list[str]:
    jvm, fs = _fs(spark, store)
    root = jvm.org.apache.hadoop.fs.Path(store)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("slice_month="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(name.split("=", 1)[1])
    return sorted(done)


def slice_months(raw: DataFrame) -> list[str]:
    """The calendar months present in the export (a bounded list: one entry per month)."""
    rows = raw.select(F.date_format("_time", "yyyy-MM").alias("m")).distinct().collect()
    return sorted(r["m"] for r in rows if r["m"] is not None)


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    done = finished_slices(spark, store)
    if not done:
        return None
    paths = [f"{store}/slice_month={m}" for m in done]
    return spark.read.option("basePath", store).parquet(*paths)


def load_slice(raw: DataFrame, month: str, stored: DataFrame | None) -> DataFrame:
    """New alerts of one month: parsed, one per sha, not already stored."""
    start = F.to_timestamp(F.lit(f"{month}-01 00:00:00"))
    part = raw.where((F.col("_time") >= start) & (F.col("_time") < start + F.expr("interval 1 month")))
    fresh = al.stored_alerts(al.parse_alert_exports(part))
    if stored is not None:
        fresh = fresh.join(stored.select("sha"), "sha", "left_anti")
    return fresh


def incremental_alert_load(spark: SparkSession, raw: DataFrame, store: str, stop_after: int | None = None) -> DataFrame:
    """Load every unfinished month slice in order; return the whole store.

    ``stop_after`` ends the run after that many slices, as a stopped job would.
    """
    done = set(finished_slices(spark, store))
    loaded = 0
    for month in slice_months(raw):
        if month in done:
            continue
        if stop_after is not None and loaded >= stop_after:
            break
        stored = read_store(spark, store)
        new = load_slice(raw, month, stored)
        new.write.mode("overwrite").parquet(f"{store}/slice_month={month}")
        loaded += 1
    return read_store(spark, store)
