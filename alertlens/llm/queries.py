"""Corpus preparation jobs over a folder of landed tables.

Each function takes the session and the folder, applies an operator of this
package to its whole table, and returns a table that can be compared between
runs: digests stand for long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.llm.exact_duplicates import exact_duplicates
from alertlens.llm.hard_negatives import hard_negatives
from alertlens.llm.merkle import FIELDS, folded_root, merkle_manifest, path_digest, row_digest
from alertlens.llm.near_duplicates import near_duplicates
from alertlens.llm.neighbours import nearest_neighbours
from alertlens.llm.packing import pack_documents
from alertlens.llm.page_text import main_texts
from alertlens.llm.personal_data import KINDS, personal_data
from alertlens.llm.quality import score_quality
from alertlens.llm.repeated_passages import remove_repeated_passages
from alertlens.llm.source_mixing import mix_sources
from alertlens.llm.token_files import read_token_files, write_token_files
from alertlens.llm.toxicity import fit_toxicity, score_toxicity
from alertlens.session import ship_package, temporary_folder

TOXIC_FROM, GOOD_FROM = 0.3, 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table; operators run Python on executors, which need this package."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary that sequences are packed for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(parts: int) -> Column:
    """Deal documents into folds by their ids, to hold one out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and how many there are."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the documents is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(_fold(4) != 2)))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good; a third of the documents is held out from training."""
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of the strict spans, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["base"])
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(named(strict), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), capacity=4096)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix that weighs the sources 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier place of the corpus holds, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and say from these files where each one's ids begin and what they are."""
    folder = temporary_folder(spark, "token-files")
    index = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file())
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(index, folder).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row's label moves on by one, as labels contain errors."""
    rows = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove each document against the whole table's hash; a fifth of them have their text lower-cased first, and must fail."""
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, changed).otherwise(F.col("text"))
    claimed = row_digest([text if name == "text" else F.col(name) for name in FIELDS])
    found = merkle_manifest(read_table(spark, data_dir, "documents"), claimed=claimed)
    found = found.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded_root(F.col("claimed"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
