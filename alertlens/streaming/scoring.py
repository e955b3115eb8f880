"""Score live alerts as they come, with features that are kept for a day per host.

The state of a host is its analyses of the last day. The first alert of a host has
its features computed from the reputation report and stored; alerts within a day
of an analysis reuse it, and a later one computes them anew. States travel with the
alerts in Arrow batches, so a host costs no calls of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from alertlens.session import ship_package
from alertlens.streaming.live import usable_features

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
SCORED = "name string, sha string, requested_at timestamp, source string, last_analysis timestamp, x_domain string"


def _features_of_host(ttl_hours: int):
    """Chooses the features of each alert of a host, and keeps its analyses as long as they are fresh."""
    fresh_for = pd.Timedelta(hours=ttl_hours)

    def run(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        asked = pd.concat(list(rows)).sort_values(["requested_at", "sha"])
        held = [(pd.Timestamp(t), x) for t, x in zip(*state.get)] if state.exists else []
        out = []
        for at, computed, stored_at, stored in zip(asked["requested_at"], asked["computed"], asked["stored_at"], asked["stored"]):
            known = [a for a in held if at - fresh_for < a[0] <= at]
            if pd.notna(stored_at):
                known.append((stored_at, stored))
            if known:
                out.append(("cache", *max(known)))
            else:
                computed = computed if pd.notna(computed) else None
                out.append(("recompute", at, computed))
                if computed is not None:
                    held.append((at, computed))
        held = [a for a in held if a[0] > asked["requested_at"].max() - fresh_for]
        if held:
            state.update(([t.as_unit("ns").value for t, _ in held], [x for _, x in held]))
        elif state.exists:
            state.remove()
        chosen = pd.DataFrame(out, columns=["source", "last_analysis", "x_domain"], index=asked.index)
        yield pd.concat([asked[["name", "sha", "requested_at"]], chosen], axis=1)

    return run


def with_kept_features(requests: DataFrame, computed: DataFrame, cache: DataFrame, ttl_hours: int = 24) -> DataFrame:
    """Give each request of a stream the features to score it with.

    ``requests`` has ``name, sha, requested_at``; ``computed`` the features that follow
    from each name's report, ``name, x_domain``; ``cache`` earlier analyses. Returns the
    requests with ``source`` ('cache' or 'recompute'), ``last_analysis`` and ``x_domain``,
    null for names without a report.
    """
    ship_package(requests.sparkSession)
    asked = requests.join(computed.select("name", F.col("x_domain").alias("computed")), "name", "left").withColumn("host", F.lower("name"))
    # An analysis is fresh in its own period and the next, so a request only looks at those of its period.
    period = lambda at: F.floor(F.unix_micros(at) / F.lit(ttl_hours * 3_600_000_000))
    periods = F.explode(F.array(period("last_analysis"), period("last_analysis") + 1)).alias("period")
    before = usable_features(cache).select(F.col("name").alias("host"), periods, F.struct("last_analysis", "x_domain").alias("_a"))
    before = before.groupBy("host", "period").agg(F.collect_list("_a").alias("_held"))
    at = F.col("requested_at")
    fresh = lambda a: (a["last_analysis"] <= at) & (a["last_analysis"] > at - F.expr(f"INTERVAL {int(ttl_hours)} HOURS"))
    asked = asked.withColumn("period", period("requested_at")).join(before, ["host", "period"], "left").withColumn("_a", F.array_max(F.filter("_held", fresh)))
    asked = asked.select("host", "name", "sha", "requested_at", "computed", F.col("_a.last_analysis").alias("stored_at"), F.col("_a.x_domain").alias("stored"))
    return asked.groupBy("host").applyInPandasWithState(
        _features_of_host(ttl_hours), SCORED, "last_analysis array<bigint>, x_domain array<string>", "append", "NoTimeout"
    )


def run_scoring(requests: DataFrame, store: str) -> None:
    """Write the stream ``requests`` to the store, as far as it goes now (restartable from its checkpoint)."""
    spark = requests.sparkSession
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            requests.writeStream.format("parquet").option("path", f"{store}/requests")
            .option("checkpointLocation", f"{store}/_scoring").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)
