"""Score documents for toxicity with a recurrent network over all overlapping word windows.

A word enters the network as a word and as characters: how much more often
toxic documents hold the word, and how much more often they hold words with its
character runs, which also covers inflected and unseen forms. These inputs are
learnt from the training documents in folds: the network sees each document with
inputs from the other folds, as they are for new texts. A document scores as its worst window.
Windows first begin some words apart. Where these leave the verdict open, the windows that
begin at any word near the suspicious ones are scored as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm import recurrent
from alertlens.llm import words as w

WINDOW, STRIDE, HIDDEN = 48, 32, 6
#: Documents whose log-odds are within this of even, from 1 to 99 percent, are looked at word by word.
OPEN = 4.6
#: At most about so many labelled documents, and bytes of text, are fetched for training.
TRAINING_ROWS, TRAINING_BYTES = 12_000, 100_000_000
#: Folds of the training documents, and how many documents the common share of toxic ones counts for in a word's odds.
FOLDS, PRIOR = 5, 4
_TABLE_BITS = 18
_RUNS = (4, 5)
_WINDOWS_AT_ONCE = 2048

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


class ToxicityModel:
    """Log-odds of words and character runs, and the network that reads them."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, seed: int = 0):
        """Train on whole texts and their labels, 0 or 1. Without both labels, every score is their mean."""
        self.tables = np.zeros((2, 1 << _TABLE_BITS), np.float32)
        self.base = float(labels.mean()) if len(labels) else 0.0
        self.parameters = None
        if min(labels.sum(), (1 - labels).sum()) < 4:
            return
        fold = np.random.default_rng(seed).permutation(len(labels)) % FOLDS
        part = lambda f: (texts.filter(pa.array(fold == f)), labels[fold == f])  # copied one at a time
        counts = [_word_counts(*part(f)) for f in range(FOLDS)]
        total = np.sum(counts, axis=0)
        windows = []
        for f, own in enumerate(counts):
            self._weigh(total - own)
            some, known = part(f)
            windows += [self._training_windows(some[at], known[at]) for at in w.byte_slices(some)]
        self._weigh(total)
        x, there, y = (np.concatenate(c) for c in zip(*windows))
        self.parameters = recurrent.trained(x, there, y, HIDDEN, seed=seed)

    def _weigh(self, counts: np.ndarray) -> None:
        """Set the log-odds of words and character runs from the documents that hold them."""
        for table, (clean, toxic) in zip(self.tables, counts):
            share = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
            table[:] = np.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share))) - np.log(share / (1 - share))

    def vectors(self, known: w.Words) -> np.ndarray:
        """The inputs of distinct words: word, strongest and mean character run."""
        word, run, of = _slots(known)
        out = np.zeros((len(word) + 1, 3), np.float32)  # the last stands for no word
        out[:-1, 0] = self.tables[0][word]
        if len(run):
            values, begins = self.tables[1][run], np.flatnonzero(np.diff(of, prepend=-1))
            out[of[begins], 1] = np.maximum.reduceat(values, begins)
            out[of[begins], 2] = np.add.reduceat(values, begins) / np.diff(begins, append=len(of))
        return out / 4

    def _training_windows(self, texts: pa.Array, labels: np.ndarray) -> tuple:
        """The window of each document that looks worst by its inputs, and any one of each clean document."""
        first, numbers, known = _distinct(texts)
        vectors = self.vectors(known)
        starts, doc = _window_starts(first, 1)
        signal = np.append(0, np.cumsum(np.maximum(vectors[numbers, :2], 0).sum(axis=1), dtype=np.float64))
        signal = signal[np.minimum(starts + WINDOW, first[doc + 1])] - signal[starts]
        some = np.flatnonzero(np.diff(doc, prepend=-1))
        worst = np.flatnonzero(signal == np.maximum.reduceat(signal, some)[doc])
        worst = worst[np.flatnonzero(np.diff(doc[worst], prepend=-1))]
        pick = np.concatenate([worst, some[labels[doc[some]] == 0]])
        at = _window_words(starts[pick], first[doc[pick] + 1], numbers, len(known.starts))
        return vectors[at], at < len(known.starts), labels[doc[pick]].astype(np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic: that of its worst window."""
        if self.parameters is None:
            return np.full(len(texts), self.base)
        first, numbers, known = _distinct(texts)
        gates = recurrent.projected(self.parameters, self.vectors(known))

        def score(starts: np.ndarray, doc: np.ndarray) -> np.ndarray:
            found = np.empty(len(starts), np.float32)
            for i in range(0, len(starts), _WINDOWS_AT_ONCE):
                part = slice(i, i + _WINDOWS_AT_ONCE)
                at = _window_words(starts[part], first[doc[part] + 1], numbers, len(known.starts)).T
                found[part] = recurrent.logits(self.parameters, gates[at], at < len(known.starts))
            return found

        starts, doc = _window_starts(first)
        found = score(starts, doc)
        worst = np.maximum.reduceat(found, np.flatnonzero(np.diff(doc, prepend=-1))) if len(doc) else found
        near = (np.abs(worst[doc]) < OPEN) & (found > -OPEN)
        starts, doc = _starts_around(starts[near], doc[near], first)
        np.maximum.at(worst, doc, score(starts, doc))
        return 1 / (1 + np.exp(-worst.astype(np.float64)))


def _word_counts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """How many clean and toxic documents hold each word, and how many distinct words with each character run they hold."""
    counts = np.zeros((2, 2, 1 << _TABLE_BITS), np.float32)
    for part in w.byte_slices(texts):
        first, numbers, known = _distinct(texts[part])
        y, doc = labels[part], np.repeat(np.arange(len(first) - 1), np.diff(first))
        holder, held = np.divmod(np.unique(doc * (len(known.starts) + 1) + numbers), len(known.starts) + 1)
        word, run, of = _slots(known)
        for v in (0, 1):
            documents = np.bincount(held, y[holder] == v, len(known.starts))
            np.add.at(counts[0, v], word, documents)
            np.add.at(counts[1, v], run, documents[of])
    return counts


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, w.Words]:
    """Letter runs in lower case: each text's first, the number of each one's word, and the distinct words."""
    words = w.split_words(pc.utf8_lower(texts), _NO_LETTER)
    column = w.texts_of(words).dictionary_encode()
    data = np.frombuffer(b" " + b" ".join(column.dictionary.to_pylist()), np.uint8)
    starts = np.flatnonzero(data == 32) + 1
    if not len(column.dictionary):
        starts = starts[:0]
    return words.first, column.indices.to_numpy(), w.Words(data, starts, np.append(starts[1:] - 1, len(data))[: len(starts)], words.first[:0])


def _slots(known: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of distinct words, of their character runs, and the word of each run.

    Runs can begin with the space before a word, which marks its beginning.
    """
    shift = np.uint64(64 - _TABLE_BITS)
    word = (w.word_hashes(known) >> shift).astype(np.int64)
    codes = w.mix(known.data.astype(np.uint64) + np.uint64(1))
    of = np.searchsorted(known.starts, np.arange(len(known.data)) + 1, side="right") - 1
    runs, owners = [], []
    for n in _RUNS:
        inside = np.flatnonzero(np.arange(len(known.data)) + n <= known.ends[of]) if len(word) else np.zeros(0, np.int64)
        runs.append((w.window_hashes(codes, n)[inside] >> shift).astype(np.int64))
        owners.append(of[inside])
    run, owner = np.concatenate(runs), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return word, run[order], owner[order]


def _window_starts(first: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Starts of overlapping windows that cover every text, at least one each, and the text of each."""
    counts = np.maximum(1, -(-(np.diff(first) - (WINDOW - stride)) // stride))
    doc = np.repeat(np.arange(len(counts)), counts)
    return first[doc] + stride * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)), doc


def _starts_around(starts: np.ndarray, doc: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every other start less than a stride away at which a window lies within its text, and the text of each."""
    around = (starts[:, None] + np.arange(1 - STRIDE, STRIDE)).ravel()
    doc = np.repeat(doc, 2 * STRIDE - 1)
    inside = (around >= first[doc]) & (around <= first[doc + 1] - WINDOW) & ((around - first[doc]) % STRIDE != 0)
    around, at = np.unique(around[inside], return_index=True)
    return around, doc[inside][at]


def _window_words(starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray, none: int) -> np.ndarray:
    """Word numbers (windows, steps); ``none`` after the end of the text."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], np.append(numbers, none)[np.minimum(at, len(numbers))], none)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, size: int = TRAINING_BYTES, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Train on about ``rows`` labelled documents of ``size`` bytes in all at most, picked by a hash of their ids."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    held = texts.select("_id", F.octet_length("text").alias("size")).join(known, "_id").agg(F.count("*"), F.sum("size")).first()
    share = min(1.0, rows / max(1, held[0]), size / max(1, held[1] or 0))
    known = known.where(F.pmod(F.xxhash64(F.lit("train"), "_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = texts.join(known, "_id").sort("_id", "text").select("text", "_label").toArrow()
    texts, labels = found["text"].combine_chunks() if len(found) else pa.array([], pa.string()), found["_label"].to_numpy()
    del found  # else the texts are held twice while the model learns
    model = ToxicityModel(texts, labels)
    del texts
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, score`` for every row: how likely its whole text is toxic, from 0 to 1.

    A null or empty text scores as a window without words. Rows that repeat an id
    are scored one by one. Other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(batch["text"][part]) for part in w.byte_slices(batch["text"])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(np.concatenate(found or [np.zeros(0)]), pa.float64())})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(scores, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
