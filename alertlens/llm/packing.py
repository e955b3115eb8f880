"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into pieces. Pieces are dealt into large
random groups; in each, best fit gives a first packing, and a local search then
moves pieces between underfull sequences: one piece moves, one is exchanged for
one, or two for one, whenever that fills the fuller of two sequences further.
Each such step raises the sum of squared fills, so the search ends, and it drains
the emptiest sequences until they are gone.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm import words as w
from alertlens.session import materialize

#: Pieces packed together: each group can leave one sequence that isn't full.
GROUP_PIECES = 50_000
_SLICE_BYTES = 4 << 20
_JOINED_WORDS = 200
_CACHED_WORDS = 1_000_000
#: The local search compares so many kinds of underfull sequences at a time with each other.
_SEARCHED_KINDS = 200
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _ascii_breaks() -> w.Breaks:
    """Breaks between ASCII letters, single digits and punctuation.

    Apostrophes and bars don't break, as contractions and special tokens hold
    them, nor do bytes beyond ASCII, which can be of any kind.
    """
    kinds = np.zeros(256, np.uint8)
    for code in range(0x21, 0x7F):
        kinds[code] = 1 if chr(code).isalpha() else 2 if chr(code).isdigit() else 0 if chr(code) in "'|" else 3
    between = np.zeros(256, bool)
    between[[16 * a + b for a in (1, 2, 3) for b in (1, 2, 3) if a != b or a == 2]] = True
    return w.Breaks(kinds, between)


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that ignore ASCII case and never join
    characters across white space or between ASCII letters, digits and punctuation.

    Each distinct piece of text is encoded once and then looked up, which makes
    natural text several times faster than encoding every text.
    """

    breaks = _ascii_breaks()

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.counts = np.zeros(1 << 16, np.int64)
        self.begins = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the index of each text's first id, with the total at the end."""
        if len(self.known) > _CACHED_WORDS:
            self.clear()
        words = w.split_words(texts, breaks=self.breaks)
        if b"<|" not in words.data.tobytes():  # special tokens are matched by case
            words = words._replace(data=_LOWER[words.data])
        column = w.texts_of(words).dictionary_encode()
        numbers = self._numbers(column.dictionary.to_pylist())[column.indices.to_numpy()]
        counts = self.counts[numbers]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(self.begins[numbers] - ends[:-1], counts) + np.arange(ends[-1])
        return self.ids[at], ends[words.first]

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        new = [x for x in words if x not in self.known]
        if new:
            ids, counts = self._encoded([x.decode() for x in new])
            first = len(self.known)
            self.counts = _with_room(self.counts, first + len(new))
            self.begins = _with_room(self.begins, first + len(new))
            self.ids = _with_room(self.ids, self.used + len(ids))
            self.counts[first : first + len(new)] = counts
            self.begins[first : first + len(new)] = self.used + np.cumsum(counts) - counts
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            self.known.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has; joined words cost less than single ones."""
        parts = [words[i : i + _JOINED_WORDS] for i in range(0, len(words), _JOINED_WORDS)]
        found = self.tokenizer.encode_batch([" ".join(part) for part in parts], add_special_tokens=False)
        counts = []
        for part, encoded in zip(parts, found):
            begins = np.cumsum([0] + [len(x) + 1 for x in part])
            at = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
            counts.append(np.histogram(at, begins)[0])
        return np.array([i for e in found for i in e.ids], np.uint32), np.concatenate(counts)


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Return the pieces of every row: ``doc_id, piece, start, length, ids_crc32``, and ``ids`` if asked for.

    A document is its token ids and then ``end_id``, so a null or empty text
    gives one piece of one id. Only documents longer than ``capacity`` are cut,
    each piece but the last being full.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_json)
        for batch in batches:
            for part in w.byte_slices(batch["text"], _SLICE_BYTES):
                yield _cut(batch["doc_id"][part], *tokenizer.encode(batch["text"][part]), capacity, end_id, with_ids)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pieces, _PIECE + ", ids array<int>" * with_ids)


def _cut(doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray, capacity: int, end_id: int, with_ids: bool) -> pa.RecordBatch:
    sizes = np.diff(first) + 1
    counts = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = piece * capacity
    length = np.minimum(capacity, sizes[doc] - start)
    all_ids = np.insert(ids, first[1:], end_id).astype("<u4")
    begin = (first[:-1] + np.arange(len(sizes)))[doc] + start
    sums = [zlib.crc32(all_ids[b : b + n]) for b, n in zip(begin.tolist(), length.tolist())]
    columns = {
        "doc_id": doc_ids.take(pa.array(doc)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
        "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
    }
    if with_ids:  # pieces follow each other without gaps
        columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begin, len(all_ids)), pa.int32()), pa.array(all_ids.view(np.int32)))
    return pa.RecordBatch.from_pydict(columns)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, **options) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of every row (see ``tokenized_pieces``).

    Sequences hold at most ``capacity`` tokens and have no gaps. Rows that repeat
    an id are packed as documents of their own. Columns besides id and text
    aren't read. An empty table gives an empty result.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer_file, capacity, **options), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns(["group"]).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        bins = drain_bins(best_fit(lengths.tolist(), capacity), lengths.tolist(), capacity)
        order = np.array([i for b in bins for i in b], np.int64)
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(lengths[order])
        begins = (ends - lengths[order])[np.flatnonzero(np.diff(number, prepend=-1))]
        table = table.take(pa.array(order))
        return table.append_column("sequence_id", pa.array(number + (key[0].as_py() << 32), pa.int64())).append_column(
            "offset", pa.array(ends - lengths[order] - begins[number], pa.int64())
        )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInArrow(packed, schema + ", sequence_id long, offset long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each piece, longest first, where it leaves the smallest gap."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set if a bin has a gap of g
    for i, length in enumerate(lengths):
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            at = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            at, gap = len(bins), capacity
            bins.append([])
        bins[at].append(i)
        by_gap[gap - length].append(at)
        if gap > length:
            gaps |= 1 << (gap - length)
    return bins


def drain_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Fill the fuller of the underfull bins from the emptier ones, as long as that can save a bin.

    Bins that hold the same lengths are of one kind and make the same exchanges
    together. Each pass goes through all underfull kinds, and the search ends with
    a pass that finds no exchange.
    """
    kinds: dict[tuple[int, ...], list[list[int]]] = defaultdict(list)
    for b in bins:
        b = sorted(b, key=lengths.__getitem__)
        kinds[tuple(lengths[i] for i in b)].append(b)
    fewest, used = -(-sum(lengths[i] for b in bins for i in b) // capacity), len(bins)
    changed = True
    while changed and used > fewest:
        changed = False
        for block in _blocks(sorted((sum(k), k) for k, same in kinds.items() if same and sum(k) < capacity)):
            emptied, moved = _drain_kinds(kinds, block, lengths, capacity)
            used, changed = used - emptied, changed or moved
            if used == fewest:
                break
    return [b for same in kinds.values() for b in same]


def _blocks(under: list[tuple]) -> Iterator[list[tuple]]:
    """The emptiest, and then all, the emptiest with the fullest and so on to the middle."""
    yield under[:_SEARCHED_KINDS]
    if len(under) > _SEARCHED_KINDS:
        half, middle = _SEARCHED_KINDS // 2, (len(under) + 1) // 2
        for at in range(0, middle, half):
            yield under[at : min(at + half, middle)] + under[max(len(under) - at - half, middle) : len(under) - at]


def _drain_kinds(kinds: dict[tuple[int, ...], list[list[int]]], block: list[tuple], lengths: list[int], capacity: int) -> tuple[int, bool]:
    """Exchange pieces between bins of the kinds of ``block``; return how many bins that empties, and whether any changed."""
    emptied, changed = 0, False
    sources, targets = list(block), block[::-1]
    for source in sources:  # grows
        for at in range(len(targets)):
            target = targets[at]
            while 0 < source[0] <= target[0] < capacity:
                givers, takers = kinds[source[1]], kinds[target[1]]
                pairs = len(givers) // 2 if source == target else min(len(givers), len(takers))
                size = len(source[1])
                both = source[1] + target[1]
                step = _best_exchange(range(size), range(size, len(both)), both, capacity - target[0]) if pairs else None
                if step is None:
                    break
                gives, takes, gain = step
                kept = [i for i in range(size) if i not in gives] + takes, [i for i in range(size, len(both)) if i not in takes] + gives
                left, filled = (sorted(x, key=both.__getitem__) for x in kept)
                after = [(source[0] - gain, tuple(both[i] for i in left)), (target[0] + gain, tuple(both[i] for i in filled))]
                for _ in range(pairs):
                    pieces = givers.pop() + takers.pop()
                    for (_, kind), places in zip(after, (left, filled)):
                        if places:
                            kinds[kind].append([pieces[i] for i in places])
                emptied, changed = emptied + pairs * (not left), True
                if not takers:
                    targets[at] = after[1]
                elif after[1][0] < capacity:
                    targets.append(after[1])
                if givers:
                    sources.append(after[0])
                else:
                    source = after[0]
                target = targets[at]
    return emptied, changed


def _best_exchange(source: list[int], target: list[int], lengths: list[int], gap: int) -> tuple[list[int], list[int], int] | None:
    """The move from the emptier to the fuller bin that fills most of its gap: one piece, one for one or two for one."""
    offers = sorted((lengths[i], i) for i in source)
    sizes = [x for x, _ in offers]
    best = None
    for back, taken in [(0, [])] + [(lengths[j], [j]) for j in target]:
        at = bisect_right(sizes, back + gap) - 1
        if at >= 0 and sizes[at] > back and (best is None or sizes[at] - back > best[2]):
            best = [offers[at][1]], taken, sizes[at] - back
        for k in range(len(sizes) if taken and (best is None or best[2] < gap) else 0):
            at = min(k, bisect_right(sizes, back + gap - sizes[k])) - 1
            if at >= 0 and sizes[at] + sizes[k] > back and (best is None or sizes[at] + sizes[k] - back > best[2]):
                best = [offers[at][1], offers[k][1]], taken, sizes[at] + sizes[k] - back
        if best and best[2] == gap:
            break
    return best
