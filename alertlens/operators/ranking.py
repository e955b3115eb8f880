"""Per-key ordering helpers that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.session import materialize


def positions_within(df: DataFrame, key: str, order: list[str], out: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each ``key`` in ``order`` (which must make rows unique).

    A plain ``row_number`` window sends every row of a key to one task, so a
    host with a third of all alerts would be sorted by a single task. Here each
    slice of the global order numbers its own rows, and a small table of
    per-(key, slice) counts gives every slice its offset.
    """
    sliced = _range_slices(df, [key], order)
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order)))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(F.col(key).alias("_key"), F.col("_pid").alias("_slice"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, local[key].eqNullSafe(offsets["_key"]) & (local["_pid"] == offsets["_slice"]))
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_offset", "_key", "_slice")
    )


def top_k_within(df: DataFrame, key: str, order: list, k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key in ``order``, ranked from 1.

    ``row_number() <= k`` is planned with a map-side group limit, so each
    task forwards at most ``k`` rows per key to the shuffle.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def _range_slices(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Range-partition on ``(keys, order)`` and tag each row with its partition number.

    Partition numbers follow the global order, so per-partition results plus
    offsets from a table with one row per (key, partition) give results over
    each whole key without funnelling a key's rows through one task. The tagged
    rows are written: range boundaries come from samples, so a plan that
    partitioned twice could place a row differently each time.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()), "slices")


def running_sums(df: DataFrame, order: list, cols: list[str], keys: list[str] | None = None, prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``cols`` in ``order``, over the whole table or within each key.

    The offset table has one row per (key, partition).
    """
    keys = keys or []
    r = _range_slices(df, keys, order)
    w = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r.select("*", *[F.sum(c).over(w).alias(f"_loc_{c}") for c in cols])
    totals = r.groupBy(*keys, "_pid").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_pid", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols]
    )
    out = local.join(offsets if keys else F.broadcast(offsets), [*keys, "_pid"])
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_loc_{c}") + F.col(f"_off_{c}"))
    return out.drop("_pid", *[f"_loc_{c}" for c in cols], *[f"_off_{c}" for c in cols])


def last_known(df: DataFrame, order: list, value: str, keys: list[str], out: str) -> DataFrame:
    """Add the last non-null ``value`` up to each row in ``order``, within ``keys``.

    What earlier partitions of a key end with comes from a table with one row per
    (key, partition).
    """
    r = _range_slices(df, keys, order)
    upto = lambda w, end: w.rowsBetween(Window.unboundedPreceding, end)
    last = lambda: F.last(value, ignorenulls=True)
    local = r.withColumn("_here", last().over(upto(Window.partitionBy("_pid", *keys).orderBy(*order), 0)))
    ends = r.where(F.col(value).isNotNull()).groupBy(*keys, "_pid").agg(F.max(F.struct(*order, value))[value].alias("_end"))
    slices = r.select(*keys, "_pid").distinct().join(ends, [*keys, "_pid"], "left")
    carried = slices.withColumn("_before", F.last("_end", ignorenulls=True).over(upto(Window.partitionBy(*keys).orderBy("_pid"), -1))).drop("_end")
    return local.join(carried, [*keys, "_pid"]).withColumn(out, F.coalesce("_here", "_before")).drop("_pid", "_here", "_before")


def with_previous(
    df: DataFrame, order: list, last_key: F.Column, cols: list[str], keys: list[str] | None = None, prefix: str = "prev_"
) -> DataFrame:
    """Add the values of ``cols`` from the preceding row in ``order`` (within each key).

    ``last_key`` must sort the rows of a partition so that its greatest value
    is the partition's last row in ``order``. The first row of a partition
    takes the last row of the nearest earlier non-empty partition of its key,
    from a table with one row per (key, partition).
    """
    keys = keys or []
    r = _range_slices(df, keys, order)
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = r.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols], F.row_number().over(w).alias("_rn"))
    lasts = r.groupBy(*keys, "_pid").agg(F.max_by(F.struct(*cols), last_key).alias("_last"))
    carry = lasts.select(
        *keys,
        "_pid",
        F.last("_last", ignorenulls=True)
        .over(Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    out = local.join(carry if keys else F.broadcast(carry), [*keys, "_pid"], "left")
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}"))
        )
    return out.drop("_pid", "_rn", "_carry", *[f"_lag_{c}" for c in cols])
