"""Turn landed documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the folder of landed tables. All but the last return
documents with their columns; the last returns where each piece of each document
lies in the sequences. ``run`` writes each step's result before the next one
reads it, so a lost executor never reaches back further than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.llm.exact_duplicates import without_duplicates
from alertlens.llm.near_duplicates import without_near_duplicates
from alertlens.llm.packing import pack_documents
from alertlens.llm.queries import TOXIC_FROM, read_table, tokenizer_file
from alertlens.llm.source_mixing import mixed_documents
from alertlens.llm.toxicity import fit_toxicity, score_toxicity
from alertlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that no window makes toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    toxic = score_toxicity(docs, model).where(F.col("score") >= TOXIC_FROM).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(toxic, docs["doc_id"] == toxic["_id"], "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of several near copies: a document goes only if one that is similar to it stays."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source the words that its weight allows, some documents twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file(), capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
