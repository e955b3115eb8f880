"""Join documents whose sets of word n-grams are similar, by MinHash banding.

1. Each text gets MinHash values over its word n-grams, cut into bands. The rows
   of a band and the number of bands follow from the recall wanted at the
   threshold. Texts with the same n-grams in the same numbers form one class of
   copies, of which one document goes on.
2. Classes meet where a band hashes to the same value. Buckets with the same
   members are compared once. A large bucket is cut into blocks, and each pair of
   blocks is a task of its own, so that no task grows with a bucket.
3. Each pair is verified on the full n-gram sets, in the first band that both
   share. A task returns link counts and one edge for each linked document,
   never the pairs themselves.
4. Linked documents form groups, found by joins that shorten paths to the
   smallest document of each group.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm import words as w
from alertlens.session import materialize

BLOCK = 512
_SLICE = 4096


def bands_for(threshold: float, recall: float, most_hashes: int = 64) -> tuple[int, int]:
    """Rows and bands that find a pair at the threshold with the wanted recall.

    More rows make a band more selective, but then more bands are needed; this
    takes the most rows for which all bands fit in ``most_hashes``.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        chance = threshold**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if rows * bands <= most_hashes:
            best = rows, bands
    if best is None:
        raise ValueError("no banding reaches this recall with so few hashes")
    return best


def near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.995, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id, group_id, links, copies, near_first`` for every row.

    ``links`` counts the other documents whose n-gram sets have a Jaccard
    similarity of at least ``threshold``, copies included. ``group_id`` is the
    smallest id among all documents that links connect, and ``copies`` the number
    of documents with this document's n-grams. ``near_first`` says whether the
    document is the one named by ``group_id`` or links to it directly.

    Words are separated by ASCII white space and compared byte by byte. A text of
    fewer than ``n`` words has one n-gram, all its words. Empty and null texts are
    copies of each other. Rows that repeat an id count as copies of one document
    if their texts agree, and may miss links to each other if not; rows without an id
    are left out, as nothing could name them. Other columns aren't read. An empty table gives an empty result.
    """
    signed, classes, tasks, sets = _meetings(docs, n, threshold, recall, id_col, text_col)
    found = materialize(_links(tasks.join(sets, "doc_id"), threshold), "links")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("linked"), F.min("least").alias("least"))
    groups = connected_groups(found.select("doc_id", "other"))
    named = (
        classes.drop("keys")
        .join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .select(
            "a", "b", "copies",
            F.coalesce("group_id", "first_id").alias("group_id"),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce((F.col("group_id") == F.col("first_id")) | (F.col("group_id") == F.col("least")), F.lit(True)).alias("near_first"),
        )
    )
    return signed.select("doc_id", "a", "b").join(named, ["a", "b"]).select("doc_id", "group_id", "links", "copies", "near_first")


def without_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.995, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop documents of which a near copy stays; no two documents that stay are near copies.

    A document without a smaller near copy stays, and those that it is the smallest
    near copy of go. This may leave others without a smaller one, so what is still open
    is compared again. Rows without an id stay. Rows that repeat an id stay or go
    together. All columns are kept.
    """
    signed, classes, tasks, sets = _meetings(docs, n, threshold, recall, id_col, text_col)
    compared, gone = tasks.join(materialize(sets, "ngrams"), "doc_id"), []
    while True:
        least = materialize(_links(compared, threshold), "links").groupBy("doc_id").agg(F.min("least").alias("least"))
        stay = least.where("doc_id < least").select(F.col("doc_id").alias("least"), F.lit(True).alias("stays"))
        later = materialize(least.where("doc_id > least").join(stay.hint("merge"), "least", "left").select("doc_id", "stays"), "near-copies")
        gone.append(later.where("stays").select("doc_id"))
        still_open = later.where("stays is null")
        if still_open.isEmpty():
            break
        task = ["unit", "left", "right"]
        again = compared.select("doc_id", *task).join(still_open.hint("merge"), "doc_id", "left_semi").select(task).distinct()
        left = compared.join(gone[-1].hint("merge"), "doc_id", "left_anti")
        compared = materialize(left.join(again.hint("merge"), task, "left_semi"), "open-comparisons")
    first = classes.select("a", "b", "first_id").join(reduce(DataFrame.union, gone).select(F.col("doc_id").alias("first_id"), F.lit(True).alias("goes")), "first_id", "left")
    others = signed.select("doc_id", "a", "b").join(first, ["a", "b"]).where("goes or doc_id != first_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(others, docs[id_col] == others["_id"], "left_anti")


def _meetings(docs: DataFrame, n: int, threshold: float, recall: float, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Signatures of all documents, classes of copies, where classes meet, and the n-grams of those that do."""
    rows, bands = bands_for(threshold, recall)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = materialize(
        texts.mapInArrow(lambda batches: (_signatures(b, n, rows, bands) for b in batches), "doc_id long, a long, b long, keys array<long>"),
        "signatures",
    )
    classes = materialize(
        signed.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("keys").alias("keys")),
        "copies",
    )
    tasks = materialize(_comparisons(classes), "comparisons")
    # The ids grow with the corpus: never broadcast them, however few they are now.
    met = tasks.select("doc_id").distinct().hint("merge")
    sets = met.join(texts, "doc_id").mapInArrow(
        lambda batches: (_ngram_sets(b, n) for b in batches), "doc_id long, ngrams binary"
    ).groupBy("doc_id").agg(F.first("ngrams").alias("ngrams"))
    return signed, classes, tasks, sets


def _links(compared: DataFrame, threshold: float) -> DataFrame:
    """What each task finds about its linked documents."""
    return compared.groupBy("unit", "left", "right").applyInArrow(
        lambda table: _verified(table, threshold), "doc_id long, other long, least long, links long"
    )


def _ngrams(texts: pa.ChunkedArray | pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams, and the index of each text's first, with the total at the end."""
    words = w.split_words(texts)
    hashes, first = w.word_hashes(words), words.first
    full = w.window_starts(first, n)
    grams = w.window_hashes(hashes, n)
    counts = np.diff(first)
    for length in range(1, n):
        short = first[:-1][counts == length]
        grams[short] = w.window_hashes(hashes, length)[short]
        full[short] = True
    return grams[full], np.concatenate([[0], np.cumsum(full)])[first]


def _signatures(batch: pa.RecordBatch, n: int, rows: int, bands: int) -> pa.RecordBatch:
    parts = []
    for at in range(0, max(len(batch), 1), 1000):
        part = batch.slice(at, 1000)
        grams, first = _ngrams(part["text"], n)
        some = np.flatnonzero(np.diff(first))
        starts = first[some]
        sums = np.zeros((len(part), 2), np.uint64)
        keys = np.zeros((len(part), bands), np.uint64)
        if len(some):
            for i, salt in enumerate((0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)):
                sums[some, i] = np.add.reduceat(w.mix(grams ^ np.uint64(salt)), starts)
            odd = np.random.default_rng(7).integers(1, 1 << 63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            for band in range(bands):
                key = np.full(len(some), band, np.uint64)
                for factor in odd[band]:
                    key = w.mix(key ^ np.minimum.reduceat(grams * factor, starts)) * np.uint64(0x9E3779B97F4A7C15)
                keys[some, band] = key
        parts.append((part["doc_id"], sums.view(np.int64), keys.view(np.int64)))
    sums, keys = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
    offsets = pa.array(np.arange(len(batch) + 1) * bands, pa.int32())
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
        ["doc_id", "a", "b", "keys"],
    )


def _comparisons(classes: DataFrame) -> DataFrame:
    """Which classes meet where: one row for each class and pair of blocks it takes part in."""
    members = classes.where((F.col("a") != 0) | (F.col("b") != 0)).select(
        F.col("first_id").alias("doc_id"), "copies", "keys", F.posexplode("keys").alias("band", "key")
    )
    met = (
        members.groupBy("band", "key")
        .agg(F.count("*").alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"), F.min("doc_id").alias("least"))
        .where("size > 1")
        .groupBy("size", "members", "least")
        .agg(F.min(F.struct("band", "key")).alias("unit"))
        .select(F.col("unit.band").alias("band"), F.col("unit.key").alias("key"), F.ceil(F.col("size") / BLOCK).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("doc_id", "band"), F.col("blocks"))
    return (
        members.join(met, ["band", "key"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "doc_id", "copies", "keys", "band", "block",
            F.xxhash64("band", "key").alias("unit"),
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
        )
    )


def _ngram_sets(batch: pa.RecordBatch, n: int) -> pa.RecordBatch:
    grams, first = _ngrams(batch["text"], n)
    sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
    return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "ngrams"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[gram]
    owner, number = owner[number >= 0], number[number >= 0]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, _SLICE):
        a, b = np.searchsorted(number, [low, low + _SLICE])
        holds = np.zeros((len(sets), min(_SLICE, int(number[b - 1]) - low + 1)), np.float32)
        holds[owner[a:b], number[a:b] - low] = 1
        out += holds @ holds.T
    return out


def _verified(table: pa.Table, threshold: float) -> pa.Table:
    """Count each document's links within the blocks, and tie it to the smallest document it reaches."""
    ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
    left, right = table["left"][0].as_py(), table["right"][0].as_py()
    band, block = table["band"][0].as_py(), table["block"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for part in table["ngrams"].chunks for x in part]
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = _overlaps(sets).astype(np.float64)
    linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    if left != right:
        linked &= block[:, None] != block[None, :]
    keys = np.concatenate([part.combine_chunks().flatten().to_numpy() if isinstance(part, pa.ChunkedArray) else part.flatten().to_numpy() for part in table["keys"].chunks])
    keys = keys.reshape(len(ids), -1)
    for earlier in range(band):
        linked &= keys[:, earlier, None] != keys[None, :, earlier]
    some = linked.any(axis=1)
    reach = ids.copy()
    while some.any():
        least = np.minimum(reach, np.where(linked, reach[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == reach).all():
            break
        reach = least
    beside = np.where(linked, ids[None, :], np.iinfo(np.int64).max).min(axis=1)
    return pa.table({"doc_id": ids[some], "other": reach[some], "least": beside[some], "links": (linked @ copies)[some].astype(np.int64)})


def connected_groups(edges: DataFrame) -> DataFrame:
    """Give each document of ``edges (doc_id, other)`` the smallest id it is connected to.

    In turns, every document ties its larger neighbours to its smallest one, and
    then its smaller ones; this ends with a star around each group's smallest
    document. A turn only needs minima and joins, whatever a document's degree.
    """
    edges = edges.where("doc_id != other").select(F.greatest("doc_id", "other").alias("u"), F.least("doc_id", "other").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            edges.join(least, "u")
            .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u != v")
            .distinct()
        )
        edges = materialize(edges, "groups")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("group_id"))
        before = now
