"""Find the most similar vectors with partitions learnt from a neighbour graph.

On a sample, each vector is tied to its nearest neighbours, and this graph is cut
into parts of equal size that break few ties. A small network then learns to
predict, from a vector alone, in which parts its neighbours lie. Every row is
indexed under its most probable part. A query goes to its several most probable
parts, as many as the wanted recall takes on vectors held back from training, and
all vectors there are compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from alertlens.session import materialize

#: At most about so many vectors are fetched to learn the partitions.
SAMPLE_ROWS = 8_000
_PART_ROWS, _MOST_PARTS = 1_000, 128
_BLOCK_ROWS = 20_000
_NEIGHBOURS, _HIDDEN = 10, 64
#: One in so many vectors of the sample is held back from training.
_HELD_BACK = 5


class Router(NamedTuple):
    """A network from a vector to the probabilities of its parts, and how many of them to search."""

    layers: tuple[np.ndarray, ...]
    probes: int

    def parts(self, x: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable first."""
        a, a0, b, b0 = self.layers
        return np.argsort(-(np.maximum(_unit(x) @ a + a0, 0) @ b + b0), axis=1, kind="stable")


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def nearest_in_sample(x: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` nearest other rows of unit vectors, nearest first."""
    out = []
    for i in range(0, len(x), 1000):
        near = x[i : i + 1000] @ x.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -2
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        out.append(np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1))
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, passes: int = 12) -> np.ndarray:
    """Cut the graph into equal parts: halve along the widest directions, then swap to keep neighbours together."""
    part = np.zeros(len(x), np.int64)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            at = np.flatnonzero(part == p)
            spread = x[at] - x[at].mean(axis=0)
            along = spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1]
            part[at[np.argsort(along, kind="stable")[len(at) // 2 :]]] += 1 << level
    most = int(np.ceil(len(x) / parts * 1.05))
    rows = np.repeat(np.arange(len(x)), graph.shape[1])
    for _ in range(passes):
        votes = np.zeros((len(x), parts), np.float32)
        np.add.at(votes, (rows, part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), part[rows]), 1)
        wish = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), wish] - votes[np.arange(len(x)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[wish[i]] < most:
                sizes[part[i]] -= 1
                sizes[wish[i]] += 1
                part[i], moved = wish[i], moved + 1
        if not moved:
            break
    return part


def fit_router(x: np.ndarray, parts: int, k: int, recall: float, steps: int = 600, seed: int = 0) -> Router:
    """Learn partitions of the sample, and how many of them hold the wanted share of the nearest ``k``.

    The latter is found among vectors held back from training, as most rows of a
    large table are as new to the network as these.
    """
    rng = np.random.default_rng(seed)
    x = rng.permutation(np.unique(_unit(x), axis=0))
    held, x = x[: len(x) // _HELD_BACK], x[len(x) // _HELD_BACK :]
    size, width = len(x), x.shape[1]
    draw = lambda *shape: rng.normal(0, np.sqrt(2 / shape[0]), shape).astype(np.float32)
    p = [draw(width, _HIDDEN), np.zeros(_HIDDEN, np.float32), draw(_HIDDEN, parts), np.zeros(parts, np.float32)]
    if parts == 1 or size <= _NEIGHBOURS or len(held) <= k:
        return Router(tuple(p), parts)
    graph = nearest_in_sample(x, _NEIGHBOURS)
    part = balanced_parts(x, graph, parts)
    wanted = np.zeros((size, parts), np.float32)
    np.add.at(wanted, (np.repeat(np.arange(size), _NEIGHBOURS), part[graph].ravel()), 0.5 / _NEIGHBOURS)
    wanted[np.arange(size), part] += 0.5
    first, second = [np.zeros_like(v) for v in p], [np.zeros_like(v) for v in p]
    for step in range(1, steps + 1):
        at = rng.integers(0, size, 512)
        hidden = np.maximum(x[at] @ p[0] + p[1], 0)
        out = hidden @ p[2] + p[3]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        error = (out / out.sum(axis=1, keepdims=True) - wanted[at]) / len(at)
        back = (error @ p[2].T) * (hidden > 0)
        for i, g in enumerate((x[at].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g**2
            p[i] -= 0.01 * (1 - step / (steps + 1)) * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    router = Router(tuple(p), parts)
    both = np.concatenate([held, x])
    order = router.parts(both)
    rank = np.argsort(order[: len(held)], axis=1)
    needed = np.sort(rank[np.arange(len(held))[:, None], order[nearest_in_sample(both, k)[: len(held)], 0]].ravel())
    return router._replace(probes=int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1)


def nearest_neighbours(
    rows: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query row.

    Nearness is the cosine in double precision, ties going to the smaller id; a
    query's own id is no candidate. With fewer candidates than ``k``, all are
    returned. Vectors that are null or zero, hold a null or a value that isn't
    finite, or differ in length from most others take no part, nor do rows without
    an id. ``recall`` is aimed at, not promised. Other columns aren't read.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    valid = materialize(
        rows.where(F.col(id_col).isNotNull() & sound)
        .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")),
        "vectors",
    )
    sizes = valid.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    usual = sizes.orderBy(F.desc("rows"), "width").first()
    schema = "query_id long, vec_id long, score double"
    if usual is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == usual["width"])
    share = min(1.0, SAMPLE_ROWS / usual["rows"])
    sample = valid.where(F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toArrow()
    parts = 1 << (min(_MOST_PARTS, max(1, usual["rows"] // _PART_ROWS)).bit_length() - 1)
    router = fit_router(_matrix(sample["vector"], usual["width"]), parts, k, recall) if len(sample) else None
    router = router or Router((np.zeros((usual["width"], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)), 1)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = router.parts(_matrix(batch["vector"], usual["width"]))[:, : router.probes].astype(np.int32)
                at = pa.array(np.arange(len(batch) + 1) * order.shape[1], pa.int32())
                yield batch.append_column("parts", pa.ListArray.from_arrays(at, pa.array(order.ravel())))

    with_parts = StructType([*valid.schema.fields, StructField("parts", ArrayType(IntegerType()))])
    placed = materialize(valid.mapInArrow(routed, with_parts), "parts")
    # Rows of a part meet its queries in blocks, so that no task holds all of either.
    held = placed.groupBy(F.col("parts")[0].alias("part")).count().collect()
    blocks = [1] * parts
    for r in held:
        blocks[r["part"]] = -(-r["count"] // _BLOCK_ROWS)
    asked = -(-usual["queries"] * router.probes // (parts * _BLOCK_ROWS)) or 1
    count = F.element_at(F.array(*[F.lit(b) for b in blocks]), F.col("part") + 1)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    indexed = (
        placed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
        .withColumn("block", dealt(count))
        .withColumn("ask", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))))
    )
    queries = (
        placed.where("asks")
        .select("vec_id", "vector", F.explode("parts").alias("part"))
        .withColumn("ask", dealt(F.lit(asked)))
        .withColumn("block", F.explode(F.sequence(F.lit(0), count - 1)))
    )
    keys = [F.col("part"), F.col("block").cast("long").alias("block"), F.col("ask").cast("long").alias("ask")]
    found = queries.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInArrow(lambda q, c: best_matches(q, c, k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros((0, width))] + [c.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width) for c in parts])


def best_matches(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of a block nearest to each query: picked in single, scored in double precision."""
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    if len(queries) and len(rows):
        width = len(queries["vector"][0])
        q, x = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
        q_ids, x_ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        q_norms, x_norms = np.sqrt((q * q).sum(axis=1)), np.sqrt((x * x).sum(axis=1))
        x32 = _unit(x)
        for i in range(0, len(q), 256):
            near = _unit(q[i : i + 256]) @ x32.T
            near[q_ids[i : i + 256, None] == x_ids[None, :]] = -2
            least = -np.partition(-near, k - 1, axis=1)[:, k - 1] if k < len(x) else np.full(len(near), -1.5)
            for j, row in enumerate(near, i):
                at = np.flatnonzero((row >= least[j - i] - 1e-5) & (row > -1.5))
                score = (x[at] * q[j]).sum(axis=1) / (x_norms[at] * q_norms[j])
                best = np.lexsort((x_ids[at], -score))[:k]
                for out, values in zip(found, (np.full(len(best), q_ids[j]), x_ids[at][best], score[best])):
                    out.append(values)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, found))))
