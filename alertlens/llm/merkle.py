"""Prove that a document belongs to a dataset, with one hash for the whole dataset.

Every row is hashed, and the hashes of each source form a tree: sixteen neighbours
are hashed together again and again until one hash stands for the source. The
sources' hashes form a last tree, whose root stands for the dataset. A row's path
names the hashes beside its own on the way up, so a changed row shows without
reading any other.

Trees are cut into aligned blocks of 4,096 hashes. A block keeps each level as one
string of hexadecimal digests, from which fixed-width substrings give both the
digests of the level above and the neighbours that a path needs. The tops of blocks
are the hashes of a smaller tree, which is treated alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Hashes that are hashed together, levels that a block holds, and characters of a digest.
_RUN, _LEVELS, _WIDTH = 16, 3, 64
_BLOCK = _RUN**_LEVELS
_PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """Hash a row's fields as text, each with its size in bytes before it; null is a dash."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path: the dataset's, unless the row has changed."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def path_digest(path: Column) -> Column:
    """One hash of all neighbours on a path, from the bottom up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def merkle_manifest(rows: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", source_col: str = "source", **kept: Column) -> DataFrame:
    """Return ``doc_id, leaf, subroot, root, path`` and the columns ``kept`` for every row.

    ``fields`` are hashed into ``leaf``. A source's rows are ordered by id, null first,
    and rows that repeat an id by their digests. Rows without a source are a source of
    their own, before all others, which are ordered by their names' bytes. ``kept``
    are small columns of ``rows`` to carry along, such as another digest to check.
    Other columns aren't read. An empty table gives an empty result.
    """
    name = F.col(source_col).cast("string")
    leaves = materialize(
        rows.select(
            F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
            row_digest([F.col(f) for f in fields]).alias("digest"),
            F.struct(F.col(id_col).alias("doc_id"), *[c.alias(n) for n, c in kept.items()]).alias("row"),
        ),
        "leaves",
    )
    placed = _numbered(leaves, ["tree"], [F.col("row.doc_id"), F.col("digest")])
    found = _with_paths(placed)
    return found.select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *[f"row.{n}" for n in kept])


def _numbered(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Add ``place``: the number, from 0, of each row within its ``keys``, without gathering a key in one task."""
    ranged = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # Numbers rise along the order: the slice is in the upper bits, the row in the lower ones.
    ranged = materialize(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered")
    cut = F.shiftright("at", 33).alias("slice")
    slices = ranged.groupBy(*keys, cut).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, "slice", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.withColumn("slice", F.shiftright("at", 33)).join(slices, [*keys, "slice"]).withColumn("place", F.col("at") + F.col("shift")).drop("slice", "at", "shift")


def _with_paths(nodes: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``tree, place, digest, row``.

    Each call handles one block of levels and leaves the levels above to the next.
    Once every tree is a single hash, these form the last tree.
    """
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
    blocks = materialize(_blocks(nodes, sizes), "blocks")
    tops = blocks.select("tree", F.col("block").alias("place"), F.col("top").alias("digest"), F.col("block").alias("row"))
    trees, most = blocks.agg(F.count_distinct("tree"), F.max("block")).first()
    if most:
        above = _with_paths(tops).select("tree", F.col("row").alias("block"), "subroot", "root", F.col("path").alias("above"))
    elif trees > 1:
        roots = _numbered(tops.select("digest", F.col("tree").alias("row")), [], [F.col("row")])
        above = _with_paths(roots.withColumn("tree", F.lit("")))
        above = above.select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "root", F.col("path").alias("above"))
    else:
        above = tops.select("tree", F.col("place").alias("block"), F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PATH).alias("above"))
    whole = blocks.join(above, ["tree", "block"])
    inside = F.transform("nodes", lambda node, i: F.struct(node["digest"].alias("digest"), node["row"].alias("row"), F.concat(_path(i), F.col("above")).alias("path")))
    return whole.select("tree", "block", "subroot", "root", F.explode(inside).alias("node")).select(
        "tree", "subroot", "root", "node.digest", "node.row", "node.path"
    )


def _blocks(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Gather each block's nodes and hash its levels: ``tree, block, nodes, levels, height, top``.

    ``levels`` holds ASCII digits as binary, whose substrings are found without
    counting characters. All blocks of a tree are equally high, as a last run is
    hashed even if it holds one node.
    """
    block = F.floor(F.col("place") / _BLOCK).alias("block")
    gathered = nodes.groupBy("tree", block).agg(F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes")).join(sizes, "tree")
    height = sum(F.when(F.col("size") > _RUN**n, 1).otherwise(0) for n in range(_LEVELS))
    level = F.array_join(F.transform("nodes", lambda node: node["digest"]), "").cast("binary")
    out = gathered.select("tree", "block", "nodes", height.alias("height"), level.alias("level0"))
    for n in range(_LEVELS):
        last = F.ceil(F.octet_length(f"level{n}") / (_RUN * _WIDTH)).cast("int") - 1
        level = F.col(f"level{n}")
        run = lambda i: F.sha2(F.substring(level, i * _RUN * _WIDTH + 1, F.lit(_RUN * _WIDTH)), 256)
        above = F.array_join(F.transform(F.sequence(F.lit(0), last), run), "").cast("binary")
        out = out.withColumn(f"level{n + 1}", F.when(F.col("height") > n, above))
    top = F.element_at(F.array(*[F.col(f"level{n}") for n in range(_LEVELS + 1)]), F.col("height") + 1)
    return out.withColumn("top", top.cast("string")).drop(f"level{_LEVELS}")


def _path(i: Column) -> Column:
    """The neighbours of a block's node ``i`` on each of its levels."""
    steps = []
    for n in range(_LEVELS):
        at = F.shiftright(i, 4 * n)
        first = (at - at % _RUN) * _WIDTH + 1
        level = F.col(f"level{n}")
        before = F.substring(level, first, at % _RUN * _WIDTH)
        after = F.substring(level, (at + 1) * _WIDTH + 1, (_RUN - 1 - at % _RUN) * _WIDTH)
        steps.append(F.struct(before.cast("string").alias("before"), after.cast("string").alias("after")))
    return F.slice(F.array(*steps), F.lit(1), F.col("height"))
