"""Find documents with identical texts through an extendible hash index on shared files.

A directory maps the leading bits of a text's hash to a bucket. It starts with
one bucket; a bucket that holds more than its capacity splits on its next bit,
and the directory doubles when a bucket needs more bits than it has. Each bucket
is the key range of one owner task. The owner sees its entries in key order,
chains those whose hashes collide, tells them apart by comparing their bytes, and
writes the bucket's file under the shared folder.

Copies of a text are combined before they are sent, so a text that makes up a
large part of the corpus reaches its owner as one entry for each batch that
held it. An owner keeps the texts of one key at a time.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.session import materialize

#: The directory never needs more bits than this: buckets grow with the corpus instead.
MOST_BITS = 17
BUCKET_BYTES = 16 << 20


def grow_directory(slot_bytes: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each directory entry, given the bytes under each value of the leading bits.

    ``slot_bytes`` has a power of two of entries. Buckets are numbered in key
    order; a bucket with one slot left can't split any further.
    """
    bits = len(slot_bytes).bit_length() - 1
    before = np.concatenate([[0], np.cumsum(slot_bytes)])
    depth, todo, buckets = 0, [(0, 0)], []
    while todo:
        prefix, local = todo.pop()
        low, high = prefix << (bits - local), (prefix + 1) << (bits - local)
        if before[high] - before[low] > capacity and local < bits:
            depth = max(depth, local + 1)
            todo += [(2 * prefix + 1, local + 1), (2 * prefix, local + 1)]
        else:
            buckets.append((prefix, local))
    return np.repeat(np.arange(len(buckets)), [1 << (depth - local) for _, local in buckets])


def exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are compared unchanged; null counts as empty, and empty texts are
    copies of each other. Of equal texts the largest ``doc_id`` stays, so a row
    without an id stays only if no copy has one. Rows that repeat both id and
    text are all marked kept or all dropped; ``without_duplicates`` leaves one of
    them. Other columns aren't read. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    signed = materialize(
        texts.select("doc_id", "key", F.octet_length("text").alias("bytes"), F.sha2("text", 256).alias("text_sha256")), "text-keys"
    )
    bits, directory = _directory(signed, bucket_bytes)
    slots = texts.sparkSession.createDataFrame(pd.DataFrame({"slot": np.arange(len(directory)), "bucket": directory.astype(np.int32)}))
    index = materialize(
        texts.mapInArrow(_combined, "key long, text string, keep_id long, group_size long")
        .withColumn("slot", _leading(bits))
        .join(F.broadcast(slots), "slot")
        .repartitionById(int(directory[-1]) + 1, F.col("bucket").cast("int"))
        .sortWithinPartitions("key")
        .select(F.col("bucket").cast("int").alias("bucket"), "key", "text", "keep_id", "group_size")
        .mapInArrow(_owned, "bucket int, key long, position int, text_sha256 string, keep_id long, group_size long"),
        "text-index",
    )
    return signed.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row left of each text, all columns kept."""
    marks = exact_duplicates(docs, id_col=id_col, text_col=text_col).where("kept")
    marks = marks.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    signed = docs.withColumn("_sha", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    same = signed["_sha"].eqNullSafe(marks["_sha"]) & signed[id_col].cast("long").eqNullSafe(marks["_id"])
    return signed.join(marks, same, "left_semi").dropDuplicates(["_sha"]).drop("_sha")


def _leading(bits: int) -> F.Column:
    """The leading bits of the key, from 0 in key order."""
    return (F.shiftright("key", 64 - bits) + (1 << (bits - 1))).cast("long") if bits else F.lit(0).cast("long")


def _directory(signed: DataFrame, bucket_bytes: int) -> tuple[int, np.ndarray]:
    keys = signed.groupBy("key").agg(F.max("bytes").alias("bytes"))
    held = keys.groupBy(_leading(MOST_BITS).alias("slot")).agg(F.sum("bytes").alias("bytes")).toPandas()
    slot_bytes = np.zeros(1 << MOST_BITS, np.int64)
    slot_bytes[held["slot"].to_numpy(np.int64)] = held["bytes"].to_numpy(np.int64)
    capacity = max(bucket_bytes, math.ceil(slot_bytes.sum() / (1 << (MOST_BITS - 2))))
    directory = grow_directory(slot_bytes, capacity)
    return len(directory).bit_length() - 1, directory


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within a batch as one entry."""
    for batch in batches:
        table = pa.table({"key": batch["key"], "text": batch["text"], "doc_id": batch["doc_id"]})
        found = table.group_by(["key", "text"]).aggregate([("doc_id", "max"), ([], "count_all")])
        yield from found.rename_columns(["key", "text", "keep_id", "group_size"]).to_batches()


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the entries of each key, which arrive together, by their bytes."""
    names = ["bucket", "key", "position", "text_sha256", "keep_id", "group_size"]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    done: list[tuple] = []
    last, chain = None, {}

    def close() -> None:
        for position, (text, (keep_id, size)) in enumerate(chain.items()):
            done.append((*last, position, hashlib.sha256(text.encode()).hexdigest(), keep_id, size))

    def entries() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        for bucket, key, text, keep_id, size in zip(*(c.to_pylist() for c in batch.columns)):
            if (bucket, key) != last:
                close()
                last, chain = (bucket, key), {}
            other_id, other_size = chain.get(text, (None, 0))
            ids = [i for i in (keep_id, other_id) if i is not None]
            chain[text] = max(ids, default=None), size + other_size
        yield entries()
        done.clear()
    close()
    yield entries()
