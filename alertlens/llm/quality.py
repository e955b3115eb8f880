"""Rank documents by quality with a Bradley-Terry model over features of their texts.

The model learns from pairs, a preferred document and another: the chance that
the first one wins is the logistic function of the difference of their scores,
and a score is a weighted sum of features. The threshold is the quantile of
scores that leaves as large a share of the training documents below it as their
labels do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.llm import words as w
from alertlens.operators.ranking import positions_within
from alertlens.session import materialize

FEATURES = (
    "capitals", "digits", "exclamations", "bars", "symbols", "punctuation", "line_breaks",  # shares of bytes
    "symbol_ends", "exclamation_ends", "lone_marks", "repeated_next", "distinct", "word_bytes", "words",
)
_KINDS = np.zeros(256, np.uint8)
for _kind, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", "|", "#$%&*@^~", "\"'(),-./:;<=>?[]_{}+`\\", "\n"), 1):
    _KINDS[[ord(c) for c in _chars]] = _kind


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all zero without words."""
    data, offsets = w.text_bytes(texts)
    words = w.split_words(texts)
    first, starts, ends = words.first, words.starts, words.ends
    counts, sizes = np.diff(first), np.diff(offsets)
    out = np.zeros((len(texts), len(FEATURES)))
    kinds = _KINDS[data]
    for i in np.flatnonzero(counts):
        out[i, :7] = np.bincount(kinds[offsets[i] : offsets[i + 1]], minlength=8)[1:] / sizes[i]
    if not len(starts):
        return out
    some = np.flatnonzero(counts)
    share = lambda flags: np.add.reduceat(flags.astype(np.float64), first[some]) / counts[some]
    hashes, doc = w.word_hashes(words), np.repeat(np.arange(len(counts)), counts)
    last, length = kinds[ends - 1], ends - starts
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort((hashes, doc))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (doc[order[1:]] != doc[order[:-1]])
    out[some, 7:] = np.stack(
        [
            share(last == 5), share(last == 3), share((length == 1) & (last >= 3)), share(same),
            np.add.reduceat(new.astype(np.float64), first[some]) / np.sqrt(counts[some] * np.minimum(counts[some], 200)),
            np.log1p(share(length)), np.log1p(counts[some]) / 10,
        ],
        axis=1,
    )
    return out


class QualityModel(NamedTuple):
    weights: np.ndarray  #: one for each feature
    threshold: float  #: score at which documents start to count as good


def fit_preferences(known: DataFrame, decay: float = 1e-4) -> QualityModel:
    """Learn from pairs of a document with label 1 and one with label 0; ``known`` has ``doc_id, features, label``.

    Every document is in a pair; those of the rarer label are in several. If all labels
    are equal there are no pairs: every document then scores alike, above or below the
    threshold as the labels say.
    """
    n, n_good, n_bad = known.agg(F.count("*"), F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not n_good or not n_bad:
        return QualityModel(np.zeros(len(FEATURES)), -5.0 if n_good else 5.0)
    numbered = positions_within(known.withColumn("_h", F.xxhash64(F.lit("pair"), "doc_id")), "label", ["_h", "doc_id"])
    side = lambda label, out: numbered.where(F.col("label") == label).select((F.col("position") % min(n_good, n_bad)).alias("at"), F.col("features").alias(out))
    difference = F.zip_with("good", "bad", lambda x, y: x - y)
    won = F.struct(F.lit(1.0).alias("label"), difference.alias("x"))
    lost = F.struct(F.lit(0.0).alias("label"), F.transform(difference, lambda x: -x).alias("x"))
    pairs = side(1, "good").join(side(0, "bad"), "at").select(F.inline(F.array(won, lost))).select("label", array_to_vector("x").alias("features"))
    weights = LogisticRegression(fitIntercept=False, regParam=decay).fit(pairs).coefficients.toArray()
    ordered = positions_within(known.select(F.lit(0).alias("all"), "doc_id", _weighted(weights).alias("score")), "all", ["score", "doc_id"])
    around = [r["score"] for r in ordered.where(F.col("position").between(n_bad, n_bad + 1)).orderBy("position").select("score").collect()]
    return QualityModel(weights, around[0] + (around[1] - around[0]) * (1 - n_bad / n))


def _weighted(weights: np.ndarray) -> Column:
    products = F.zip_with("features", F.array(*[F.lit(float(x)) for x in weights]), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Return ``doc_id, score`` for every row: the chance, from 0 to 1, that its text beats one at the threshold.

    ``labels`` names the documents to learn from, all of which are used; those with a
    null label are left out. A null or empty text has no features and scores like any
    other. Rows that repeat an id are scored one by one. Other columns aren't read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, features array<double>"
    described = materialize(texts.mapInArrow(_described, schema), "features")
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    model = fit_preferences(materialize(described.join(known, "doc_id"), "labelled-features"))
    return described.select("doc_id", (1 / (1 + F.exp(model.threshold - _weighted(model.weights)))).alias("score"))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_features(batch["text"][part]) for part in w.byte_slices(batch["text"])]
        values = np.concatenate(found or [np.zeros((0, len(FEATURES)))])
        at = pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32())
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "features": pa.ListArray.from_arrays(at, pa.array(values.ravel()))})
