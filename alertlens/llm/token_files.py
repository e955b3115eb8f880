"""Write tokenized documents as files of binary records, and read them in any order.

A record is the length of its data in bytes (8 bytes), a masked checksum of that
length, the data, and a masked checksum of the data (4 bytes each): the framing
that TFRecord readers know. The data are a document's token ids, as 2-byte numbers
if the vocabulary allows, else as 4-byte ones, all little-endian. Files follow each
other in the order of the documents' ids. A separate index says for each document
in which file and where its record lies, so that a training job can read records
in a shuffled order without scanning the files.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlens.llm import words as w
from alertlens.llm.packing import WordTokenizer
from alertlens.session import materialize

_SLICE_BYTES = 4 << 20
#: About how many bytes of records a task reads, and how many of them at once.
_READ_BYTES, _READ_SLICE = 128 << 20, 16 << 20
#: Bytes before and after the data of a record.
_HEAD, _TAIL = 12, 4
_CASTAGNOLI = 0x82F63B78
_CHUNK = 32


def _remainders() -> np.ndarray:
    """The checksum's register after each possible pair of bytes."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        table = (table >> 1) ^ (table & 1) * np.uint32(_CASTAGNOLI)
    return table


_AFTER_PAIR = _remainders()


class _Skip:
    """Moves registers past a number of zero bytes: a linear map, kept as one table per byte of the register."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        self.tables = [np.bitwise_xor.reduce(bits.astype(np.uint32) * columns[8 * i : 8 * i + 8], axis=1) for i in range(4)]

    def __call__(self, registers: np.ndarray) -> np.ndarray:
        a, b, c, d = self.tables
        return a[registers & 255] ^ b[(registers >> 8) & 255] ^ c[(registers >> 16) & 255] ^ d[registers >> 24]

    def twice(self) -> _Skip:
        return _Skip(self(self.columns))


def _skips() -> list[_Skip]:
    columns = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(_CHUNK):
        columns = _AFTER_PAIR[columns & 0xFFFF] ^ (columns >> 16)
    skips = [_Skip(columns)]
    while len(skips) < 40:
        skips.append(skips[-1].twice())
    return skips


_PAST_CHUNKS = _skips()


def masked_checksums(pairs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of many byte strings at once.

    ``pairs`` holds their bytes without gaps, as little-endian 16-bit numbers, and
    ``sizes`` how many of these each one has, at least one. The strings are cut into
    chunks that advance side by side; the chunks' registers are then moved past what
    follows them and combined.
    """
    if not len(sizes):
        return np.zeros(0, np.uint32)
    chunks = -(-sizes // _CHUNK)
    first = np.cumsum(chunks) - chunks
    ends = np.cumsum(sizes)
    # Chunks are filled from the end: leading zeros don't change a register of zero.
    shift = (first + chunks) * _CHUNK - ends
    filled = np.zeros(int(chunks.sum()) * _CHUNK, np.uint16)
    filled[np.arange(len(pairs)) + np.repeat(shift, sizes)] = pairs
    begin = ends - sizes + shift
    filled[begin] ^= 0xFFFF  # the register starts with all bits set
    filled[begin[sizes > 1] + 1] ^= 0xFFFF
    registers = np.zeros(int(chunks.sum()), np.uint32)
    for column in np.ascontiguousarray(filled.reshape(-1, _CHUNK).T):
        registers = _AFTER_PAIR[(registers ^ column) & 0xFFFF] ^ (registers >> 16)
    after = np.repeat(first + chunks, chunks) - np.arange(len(registers)) - 1
    for bit in range(int(after.max()).bit_length()):
        at = np.flatnonzero(after >> bit & 1)
        registers[at] = _PAST_CHUNKS[bit](registers[at])
    sums = ~(np.bitwise_xor.reduceat(registers, first) ^ np.where(sizes > 1, 0, 0xFFFF).astype(np.uint32))
    return ((sums >> 15) | (sums << 17)) + np.uint32(0xA282EAD8)


def framed(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Records of sequences that follow each other in ``ids``, as the 16-bit numbers of a file."""
    data, sizes = ids.view("<u2"), counts * (ids.itemsize // 2)
    out = np.empty(len(data) + len(sizes) * (_HEAD + _TAIL) // 2, "<u2")
    begin = np.cumsum(sizes + (_HEAD + _TAIL) // 2) - sizes - (_HEAD + _TAIL) // 2
    length = (sizes * 2).astype("<u8").view("<u2")
    sums = [masked_checksums(length, np.full(len(sizes), 4)), masked_checksums(data, sizes)]
    out[begin[:, None] + np.arange(4)] = length.reshape(-1, 4)
    out[begin[:, None] + [4, 5]] = sums[0].astype("<u4").view("<u2").reshape(-1, 2)
    out[np.arange(len(data)) + np.repeat(begin + _HEAD // 2 - (np.cumsum(sizes) - sizes), sizes)] = data
    out[(begin + sizes)[:, None] + [6, 7]] = sums[1].astype("<u4").view("<u2").reshape(-1, 2)
    return out


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write every row's token ids and ``end_id`` to new files in ``folder``; return their index.

    The index, ``doc_id, file, offset, bytes, start, n_tokens``, is kept in the
    folder ``index`` beside the files. ``offset`` is the first byte of a record,
    ``start`` counts the ids of all documents before it. Rows without an id come
    first, and rows that repeat one follow each other. A null or empty text gives
    the end id alone. Other columns aren't read. ``folder`` is one that all
    executors share, and must not hold an index yet. Files that the index doesn't
    name were left by tasks that failed. An empty table gives an empty index.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out, begin, start = None, None, 0, 0
        number = TaskContext.get().partitionId()
        name = f"tokens-{number:06d}-{uuid.uuid4().hex[:12]}.tfrecord"
        try:
            for batch in batches:
                for part in w.byte_slices(batch["text"], _SLICE_BYTES):
                    if out is None:
                        tokenizer = WordTokenizer(tokenizer_json)
                        width = "<u2" if max(end_id, tokenizer.tokenizer.get_vocab_size()) <= 1 << 16 else "<u4"
                        files, root = FileSystem.from_uri(folder)
                        out = files.open_output_stream(posixpath.join(root, name))
                    ids, first = tokenizer.encode(batch["text"][part])
                    counts = np.diff(first) + 1
                    records = framed(np.insert(ids, first[1:], end_id).astype(width), counts)
                    out.write(records.data.cast("B"))
                    sizes = counts * np.dtype(width).itemsize + _HEAD + _TAIL
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch["doc_id"][part],
                        "number": pa.array(np.full(len(sizes), number), pa.int32()),
                        "file": pa.array([name] * len(sizes)),
                        "offset": pa.array(begin + np.cumsum(sizes) - sizes),
                        "bytes": pa.array(sizes),
                        "before": pa.array(start + np.cumsum(counts) - counts),
                        "n_tokens": pa.array(counts),
                    })
                    begin, start = begin + int(sizes.sum()), start + int(counts.sum())
        finally:
            if out is not None:
                out.close()

    spark = docs.sparkSession
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    schema = "doc_id long, number int, file string, offset long, bytes long, before long, n_tokens long"
    placed = materialize(ordered.mapInArrow(written, schema), "records")
    sizes = placed.groupBy("number").agg(F.sum("n_tokens").alias("tokens"))  # one row per file
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("number", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    placed.join(sizes, "number").select(
        "doc_id", "file", "offset", "bytes", (F.col("first") + F.col("before")).alias("start"), "n_tokens"
    ).write.parquet(f"{folder}/index")
    return token_index(spark, folder)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's record lies in the files of ``folder``."""
    return spark.read.parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """Add ``ids`` to rows of an index: the token ids as little-endian unsigned 32-bit numbers.

    Any rows of the index will do. They come in the order of the files, or in a
    random but repeatable one if ``shuffle_seed`` is given. Records that follow each
    other are read together. A record whose length or checksums don't fit raises an
    error that names its file.
    """
    order = [F.col("file"), F.col("offset")]
    if shuffle_seed is not None:
        order.insert(0, F.xxhash64(F.lit(shuffle_seed), *order))
    total = index.agg(F.sum("bytes")).first()[0] or 0

    def loaded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            ends = np.cumsum(batch["bytes"].to_numpy())
            at = 0
            while at < len(batch):
                upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _READ_SLICE, "right")))
                part = batch.slice(at, upto - at)
                yield part.append_column("ids", _records(files, root, part))
                at = upto

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.repartitionByRange(total // _READ_BYTES + 1, *order).sortWithinPartitions(*order).mapInArrow(loaded, schema + ", ids binary")


def _records(files: FileSystem, root: str, rows: pa.RecordBatch) -> pa.Array:
    """Ids of the records that ``rows`` of an index name, in that order."""
    names = rows["file"].dictionary_encode()
    number, offset, size = names.indices.to_numpy(), rows["offset"].to_numpy(), rows["bytes"].to_numpy()
    order = np.lexsort((offset, number))
    number, offset, size = number[order], offset[order], size[order]
    new = np.ones(len(order), bool)  # where a record doesn't follow the one before it
    new[1:] = (np.diff(number) != 0) | (offset[:-1] + size[:-1] != offset[1:])
    starts, parts = np.flatnonzero(new), []
    for a, b in zip(starts, np.append(starts[1:], len(order))):
        with files.open_input_file(posixpath.join(root, names.dictionary[number[a]].as_py())) as f:
            parts.append(f.read_at(int(size[a:b].sum()), int(offset[a])))
    found = np.frombuffer(b"".join(parts), "<u2")
    names_read = [names.dictionary[i].as_py() for i in np.unique(number)]
    if len(found) * 2 != size.sum():
        raise ValueError(f"records end early in {names_read}")
    begin, pairs = (np.cumsum(size) - size) // 2, (size - _HEAD - _TAIL) // 2
    inside = np.arange(pairs.sum()) + np.repeat(begin + _HEAD // 2 - (np.cumsum(pairs) - pairs), pairs)
    data = found[inside]
    ids = rows["n_tokens"].to_numpy()[order]
    width = "<u2" if (pairs == ids).all() else "<u4"
    if not np.array_equal(framed(data.view(width), ids), found):
        raise ValueError(f"damaged records in {names_read}")
    ends = np.concatenate([[0], np.cumsum(ids * 4)])
    column = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.view(width).astype("<u4"))])
    return column.take(pa.array(np.argsort(order)))
