"""Find hard negatives: vectors of another class that are almost as near as an anchor's own.

Anchors are clustered by direction. The angle between a vector and a cluster's
centre bounds its inner product with every member, so all members share one list of
vectors, sorted by that bound. Each member walks down the list and stops as soon as
no later vector can reach what it has found already. Results are exact.

The list is cut into blocks of vectors, which tasks walk side by side. A first walk
finds the positives, a second one the negatives in the range that each positive sets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.session import materialize

#: At most about so many anchors are fetched to learn the clusters, of so many anchors each.
SAMPLE_ROWS = 8_000
_MOST_CLUSTERS, _CLUSTER_ROWS = 64, 32
#: About how many vector components a task holds of the list, and of the anchors.
_BLOCK_VALUES, _GROUP_VALUES = 1 << 21, 1 << 17
_STEP = 1_024
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_PAIRS = "anchor_id long, positive_id long, vec_id long, score long, positive_score long"


class Vectors(NamedTuple):
    """Rows of a block, or the members of a cluster."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def take(self, at: np.ndarray) -> Vectors:
        return Vectors(*[column[at] for column in self])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-300)


def fit_directions(x: np.ndarray, clusters: int, passes: int = 10, seed: int = 0) -> np.ndarray:
    """Centres of clusters of similar directions."""
    x = _unit(x)
    centres = x[np.random.default_rng(seed).permutation(len(x))[:clusters]]
    for _ in range(passes):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(np.bincount(nearest, minlength=len(centres))[:, None] > 0, _unit(sums), centres)
    return centres


def shared_list(members: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by the greatest inner product that any member of length 1 can have with them; return it too."""
    centre = _unit(_unit(members).sum(axis=0))
    angle = lambda x: np.arccos(np.clip(_unit(x) @ centre, -1, 1))
    # The margin covers rounding in angles.
    apart = np.maximum(angle(rows) - angle(members).max() - 1e-6, 0)
    most = np.linalg.norm(rows, axis=1) * np.cos(apart)
    order = np.argsort(-most, kind="stable")
    return order, most[order]


def walk(members: Vectors, rows: Vectors, least: np.ndarray, most: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, ...]:
    """Find the first ``k`` rows for each member and each of its ranges of scores.

    ``least`` and ``most`` have a row per member and a column per range. Returns
    member, range, row and score of each find.
    """
    order, bounds = shared_list(members.values, rows.values)
    lengths = np.linalg.norm(members.values, axis=1)
    exact = np.float64 if lengths.max() * bounds.max(initial=0) < 2**52 else np.int64
    ranges = least.shape[1]
    need = least.copy()
    found = np.zeros((4, 0), np.int64)
    for at in range(0, len(order), _STEP):
        live = np.flatnonzero(bounds[at] * lengths * (1 + 1e-9) + 1e-6 >= need.min(axis=1))
        if not len(live):
            break
        part = order[at : at + _STEP]
        score = members.values[live].astype(exact) @ rows.values[part].astype(exact).T
        allowed = (members.labels[live, None] == rows.labels[part]) == same_label
        allowed &= members.ids[live, None] != rows.ids[part]
        new = [found]
        for r in range(ranges):
            inside = allowed & (score >= need[live, r, None]) & (score <= most[live, r, None])
            if len(part) > k:  # rows below the k-th best of this step can't count
                best = np.where(inside, score, _LEAST)
                inside &= score >= np.partition(best, len(part) - k, axis=1)[:, len(part) - k, None]
            i, j = np.nonzero(inside)
            new.append(np.stack([live[i], np.full(len(i), r), part[j], score[i, j].astype(np.int64)]))
        found = np.concatenate(new, axis=1)
        found = found[:, np.lexsort((rows.ids[found[2]], -found[3], found[1], found[0]))]
        place = found[0] * ranges + found[1]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        found, place, rank = found[:, rank < k], place[rank < k], rank[rank < k]
        full = place[rank == k - 1]
        need[full // ranges, full % ranges] = found[3, rank == k - 1]
    return tuple(found)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: float = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down, so that scores, which are
    inner products, are whole numbers (they must fit into 64 bits). Higher scores come
    first, ties going to the smaller id. An anchor's positives are its first other rows
    of the same label. Its negatives for a positive are the first rows of other labels
    that score at most as high as the positive, and at least ``least_percent`` of that:
    closer ones are often mislabelled. All are returned where there are fewer, and
    positives without negatives give no row.

    Rows without id, label or vector take no part, nor do vectors that are empty, hold a
    null or a value that isn't finite, or differ in length from most others. Rows with
    an anchor's own id are never its partners. Other columns aren't read.
    """
    spark = rows.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (F.size(vector) > 0)
    valid = materialize(
        rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound).select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.col(label_col).cast("string").alias("label"),
            F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        ),
        "labelled-vectors",
    )
    sizes = valid.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors"))
    usual = sizes.orderBy(F.desc("rows"), "width").first()
    if usual is None or not usual["anchors"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    width = usual["width"]
    valid = valid.where(F.size("vector") == width)
    anchors = _grouped_anchors(valid.where("asks").drop("asks"), usual["anchors"], width)
    blocks = usual["rows"] * width // _BLOCK_VALUES + 1
    groups = usual["anchors"] * width // _GROUP_VALUES + 1
    listed = (
        valid.drop("asks")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    )

    def met(asking: DataFrame, k: int) -> DataFrame:
        asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        task = lambda a, b: _walk_block(a, b, k)
        return asking.groupBy("group", "block").cogroup(listed.groupBy("group", "block")).applyInArrow(task, _PAIRS)

    first = lambda df, k, *keys: df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    ).where(F.col("rank") <= k)
    near = first(met(anchors.withColumn("ranges", F.lit(None).cast("array<struct<id:long,least:long,most:long>>")), positives), positives, "anchor_id")
    # The least score that is still the given share of the positive's, rounded up.
    least = F.ceil(F.col("score").cast("decimal(20, 0)") * least_percent / 100).cast("long")
    ranges = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), least.alias("least"), F.col("score").alias("most"))).alias("ranges"))
    asking = materialize(anchors.join(ranges, anchors["vec_id"] == ranges["anchor_id"]).drop("anchor_id"), "positives")
    return first(met(asking, negatives), negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _grouped_anchors(anchors: DataFrame, count: int, width: int) -> DataFrame:
    """Add ``cluster`` and ``group``: whole clusters, or parts of large ones, that a task can hold."""
    share = min(1.0, SAMPLE_ROWS / count)
    sample = anchors.where(F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toArrow()
    clusters = min(_MOST_CLUSTERS, len(sample) // _CLUSTER_ROWS + 1)
    centres = fit_directions(_matrix(sample["vector"], width), clusters) if len(sample) else np.zeros((1, width))

    def assigned(batches):
        for batch in batches:
            nearest = (_matrix(batch["vector"], width) @ centres.T).argmax(axis=1)
            yield batch.append_column("cluster", pa.array(nearest, pa.int32()))

    placed = materialize(anchors.mapInArrow(assigned, "vec_id long, label string, vector array<long>, cluster int"), "anchors")
    sizes = {r["cluster"]: r["count"] for r in placed.groupBy("cluster").count().collect()}
    sizes = [sizes.get(c, 0) for c in range(len(centres))]
    of = lambda values: F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("cluster") + 1)
    at = of(np.cumsum(sizes) - sizes) + F.pmod(F.xxhash64("vec_id"), of(np.maximum(sizes, 1)))
    return placed.withColumn("group", F.floor(at * width / _GROUP_VALUES))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros((0, width), np.int64)] + [c.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for c in chunks])


def _walk_block(asking: pa.Table, listed: pa.Table, k: int) -> pa.Table:
    """Let all clusters of a group walk a block: for positives, or within ranges for negatives."""
    out = [np.zeros((5, 0), np.int64)]
    if len(asking) and len(listed):
        width = len(asking["vector"][0])
        labels = pa.chunked_array([*asking["label"].chunks, *listed["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        members = Vectors(asking["vec_id"].to_numpy(), labels[: len(asking)], _matrix(asking["vector"], width))
        rows = Vectors(listed["vec_id"].to_numpy(), labels[len(asking) :], _matrix(listed["vector"], width))
        ranges = asking["ranges"].to_pylist()
        slots = max(len(r or [0]) for r in ranges)
        finding_positives = ranges[0] is None
        ids, least, most = np.full((3, len(asking), slots), _MOST)
        if finding_positives:
            ids[:], least[:] = -1, _LEAST
        else:
            for i, r in enumerate(ranges):
                for j, x in enumerate(r):
                    ids[i, j], least[i, j], most[i, j] = x["id"], x["least"], x["most"]
        cluster = asking["cluster"].to_numpy()
        for c in np.unique(cluster):
            at = np.flatnonzero(cluster == c)
            member, slot, row, score = walk(members.take(at), rows, least[at], most[at], finding_positives, k)
            member = at[member]
            out.append(np.stack([members.ids[member], ids[member, slot], rows.ids[row], score, most[member, slot]]))
    return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score", "positive_score"), np.concatenate(out, axis=1))))
