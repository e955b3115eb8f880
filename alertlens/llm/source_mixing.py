"""Mix sources of documents to target weights, measured in words.

Within each source, documents get a random but repeatable order from a hash of
their ids. The order is cut into slices; sums over slices say which slice holds
the end of the source's budget, and running sums within slices where exactly it
ends. A source whose budget exceeds its size is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.session import materialize

_SLICE_ROWS = 5_000
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source, ``source, source_size``.

    Sources take the weights in turn, in the order of their names by code point,
    null last, and share ``share`` times all words. No target exceeds
    ``most_repeats`` times its source; what it would have had beyond that goes to
    the others by weight. So each source gets the same multiple of its weight
    unless it is full, and the sources fill up in the order of size over weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    most = F.col("source_size") * float(most_repeats)
    fills = Window.orderBy(F.col("most") / F.col("weight"), "source")
    earlier = fills.rowsBetween(Window.unboundedPreceding, -1)
    rest = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (turn + 1).cast("int")))
        .withColumn("most", most)
        .withColumn("total", F.sum("source_size").over(everything) * float(share))
        # What each unit of weight gets, if the sources before this one are full and no other is.
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), F.col("source").isNotNull(), F.col("source"), F.col("level").alias("x")))).over(everything)["x"])
        .select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken`` for every row.

    ``size`` counts the words of the text (null: 0), and ``taken`` how many words
    the mix takes from it, repeats counted. The words taken from a source add up
    to its target, rounded down: the document at which the budget ends gives only
    its first words. Rows without a source are a source of their own. Rows that
    repeat an id follow each other, in the order of their sizes. The same input
    and seed give the same mix. An empty table gives an empty result.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("key", F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))),
        "source-words",
    )
    rows = sized.count()
    bits = max(0, (rows // _SLICE_ROWS).bit_length())
    sized = sized.withColumn("slice", F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long"))

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    targets = source_targets(sizes, weights, share, most_repeats)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    budgets = slices.join(targets, same(slices, targets)).select(slices["*"], "source_size", "target")

    order = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("upto", F.sum("size").over(order))
    joined = placed.join(budgets, same(placed, budgets) & (placed["slice"] == budgets["slice"]))
    return joined.select(
        "doc_id", placed["source"], "size", "source_size", "target",
        _taken(F.floor("target"), F.col("source_size"), F.col("size"), F.col("before") + F.col("upto")).alias("taken"),
    )


def _taken(budget: Column, source_size: Column, size: Column, upto: Column) -> Column:
    """Words taken from a document: whole rounds, then what the last round leaves for it."""
    rounds = F.when(source_size > 0, F.floor(budget / source_size)).otherwise(0)
    left = budget - rounds * source_size
    return (rounds * size + F.least(size, F.greatest(F.lit(0), left - (upto - size)))).cast("long")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself, with all columns of ``docs``: a document appears once for each round that takes it.

    The last appearance of a document at which a budget ends holds its first words only.
    """
    plan = mix_sources(docs, id_col=id_col, text_col=text_col, **options)
    plan = plan.where("taken > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("size").alias("_size"), F.max("taken").alias("_taken"))
    joined = docs.join(plan, docs[id_col].eqNullSafe(plan["_id"]))
    rounds = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    last = F.col("_taken") - F.col("_round") * F.col("_size")
    words = F.slice(F.split(text_col, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, last.cast("int"))
    cut = F.when(last < F.col("_size"), F.array_join(words, "")).otherwise(F.col(text_col))
    return joined.withColumn("_round", F.explode(F.sequence(F.lit(0), rounds - 1))).withColumn(text_col, cut).select(*docs.columns)
