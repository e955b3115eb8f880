"""Remove passages that an earlier place of the corpus already holds.

A window is ``window`` consecutive words of one document. Every word covered by
a window whose word sequence also starts earlier goes, where earlier means in a
document with a smaller id, or earlier in the same document.

Hashing every window of the corpus and comparing all of them would move several
times the corpus. Instead, short anchors are hashed, and only where the word
position modulo 13 lies in the difference cover {0, 1, 3, 9}. For any two places
that hold the same window, some offset below 13 brings both onto the cover, so
they share an anchor there. Documents are dealt into chunks by their id; then

1. each chunk sends its distinct anchors, and learns which other chunks have,
2. it extends the shared anchors to whole windows, and sends those,
3. it learns which of them start earlier elsewhere, and drops their words.

A passage that many documents share is sent once per chunk, however often the
chunk has it, so no task sees all its copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm import words as w

PERIOD, COVER = 13, (0, 1, 3, 9)
_ON_COVER = np.isin(np.arange(PERIOD), COVER)
#: A second hash base: the bucket of a window says more about it than its hash does.
_BUCKET_BASE = 0xA0761D6478BD642F
_CHUNK_BYTES = 4 << 20
_BUCKET_BYTES = 24 << 20
_SENT = "chunk long, bucket long, hashes binary, owners binary"
_TOLD = "chunk long, hashes binary"


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text`` for every row, ``text`` holding the words
    that stay, joined by single spaces.

    Words are separated by ASCII white space and compared byte by byte. A null
    or empty text has no words and stays as an empty text. Rows with equal ids
    count as one place in the order, earlier texts first by their bytes; a null
    id comes before all others. Other columns aren't read. An empty table gives
    an empty result.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    anchor = window - PERIOD + 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = math.ceil((size + 1) / _CHUNK_BYTES), math.ceil((size + 1) / _BUCKET_BYTES)
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(chunks)))

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        return _sent(key[0].as_py(), *_anchors(_Chunk(table), anchor, buckets)[:2])

    def windows(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        bucket, hashes, places, repeated = _anchors(chunk, anchor, buckets)
        shared = np.isin(hashes, _numbers(told["hashes"])) | repeated
        begins = _starts_around(places[shared[chunk.inverse]], chunk.words.first, window)
        found = w.window_hashes(chunk.hashes, window)[begins]
        other = w.window_hashes(chunk.hashes, window, _BUCKET_BASE)[begins]
        found, at = np.unique(found, return_index=True)
        owners = chunk.ids[np.searchsorted(chunk.words.first, begins[at], side="right") - 1]
        return _sent(key[0].as_py(), _bucket(other[at], buckets), found, owners)

    def kept(table: pa.Table, told: pa.Table) -> pa.Table:
        return _without(_Chunk(table), _numbers(told["hashes"]), window)

    groups = chunked.groupBy("chunk")
    told = groups.applyInArrow(anchors, _SENT).groupBy("bucket").applyInArrow(_shared_anchors, _TOLD)
    sent = groups.cogroup(told.groupBy("chunk")).applyInArrow(windows, _SENT)
    told = sent.groupBy("bucket").applyInArrow(_later_windows, _TOLD)
    return groups.cogroup(told.groupBy("chunk")).applyInArrow(kept, "doc_id long, n_words long, n_removed long, text string")


class _Chunk:
    """The documents of a chunk in corpus order, with their word hashes."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if len(table) else table
        nulls = table["doc_id"].null_count
        if nulls:  # Arrow sorts null last
            table = pa.concat_tables([table.slice(len(table) - nulls), table.slice(0, len(table) - nulls)])
        self.doc_ids = table["doc_id"]
        self.ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        self.words = w.split_words(table["text"])
        self.hashes = w.word_hashes(self.words)
        self.inverse = np.zeros(0, np.int64)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(buckets)


def _anchors(chunk: _Chunk, length: int, buckets: int) -> tuple:
    """Distinct anchors of the chunk with their buckets; the places of all, and which repeat."""
    first = chunk.words.first
    within = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    places = np.flatnonzero(w.window_starts(first, length) & _ON_COVER[within % PERIOD])
    hashes, chunk.inverse, counts = np.unique(
        w.window_hashes(chunk.hashes, length)[places], return_inverse=True, return_counts=True
    )
    return _bucket(hashes, buckets), hashes, places, counts > 1


def _starts_around(anchors: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Where windows start that hold an anchor at one of the offsets below the period."""
    edge = np.zeros(first[-1] + 1, np.int64)
    np.add.at(edge, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(edge, anchors + 1, -1)
    return np.flatnonzero((np.cumsum(edge[:-1]) > 0) & w.window_starts(first, window))


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all first bytes first: equal high bytes then compress well."""
    return np.ascontiguousarray(numbers.astype("<i8" if numbers.dtype.kind == "i" else "<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes, dtype: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for part in column.chunks for x in part]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _sent(chunk: int, bucket: np.ndarray, hashes: np.ndarray, owners: np.ndarray | None = None) -> pa.Table:
    """One row for each bucket that gets hashes, which stay in ascending order."""
    order = np.argsort(bucket, kind="stable")
    names, begins = np.unique(bucket[order], return_index=True)
    parts = np.split(order, begins[1:]) if len(names) else []
    return pa.table({
        "chunk": pa.array([chunk] * len(names), pa.int64()),
        "bucket": pa.array(names.astype(np.int64), pa.int64()),
        "hashes": pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
        "owners": pa.array([None if owners is None else _planes(owners[p]) for p in parts], pa.binary()),
    })


def _told(table: pa.Table, hashes: np.ndarray, tell: np.ndarray) -> pa.Table:
    """Give each chunk those of its hashes for which ``tell`` holds."""
    sizes = [len(x.as_buffer()) // 8 for part in table["hashes"].chunks for x in part]
    parts = np.split(np.arange(len(hashes)), np.cumsum(sizes)[:-1]) if sizes else []
    return pa.table({"chunk": table["chunk"], "hashes": pa.array([hashes[p][tell[p]].tobytes() for p in parts], pa.binary())})


def _shared_anchors(table: pa.Table) -> pa.Table:
    hashes = _numbers(table["hashes"])
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return _told(table, hashes, counts[inverse] > 1)


def _later_windows(table: pa.Table) -> pa.Table:
    """Tell each chunk which of its windows a document with a smaller id holds too."""
    hashes = _numbers(table["hashes"])
    owners = np.concatenate([_from_planes(x.as_py(), np.int64) for part in table["owners"].chunks for x in part])
    order = np.argsort(hashes, kind="stable")
    begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
    earliest = np.minimum.reduceat(owners[order], begins)
    later = np.empty(len(hashes), bool)
    later[order] = owners[order] > np.repeat(earliest, np.diff(begins, append=len(hashes)))
    return _told(table, hashes, later)


def _without(chunk: _Chunk, elsewhere: np.ndarray, window: int) -> pa.Table:
    first = chunk.words.first
    begins = np.flatnonzero(w.window_starts(first, window))
    hashes = w.window_hashes(chunk.hashes, window)[begins]
    repeat = np.isin(hashes, elsewhere)
    order = np.argsort(hashes, kind="stable")
    again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    repeat[again] = True
    edge = np.zeros(first[-1] + 1, np.int64)
    edge[begins[repeat]] += 1
    edge[begins[repeat] + window] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    n_gone = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
    data, starts, ends, _ = chunk.words
    texts = []
    for i in range(len(first) - 1):
        a, b = first[i], first[i + 1]
        if a == b:
            texts.append(b"")
        elif n_gone[i]:
            stay = np.flatnonzero(~gone[a:b]) + a
            texts.append(b" ".join([data[s:e].tobytes() for s, e in zip(starts[stay].tolist(), ends[stay].tolist())]))
        else:
            texts.append(b" ".join(data[starts[a] : ends[b - 1]].tobytes().split()))
    return pa.table({
        "doc_id": chunk.doc_ids,
        "n_words": pa.array(np.diff(first), pa.int64()),
        "n_removed": pa.array(n_gone, pa.int64()),
        "text": pa.array(texts, pa.binary()).cast(pa.string()),
    })
