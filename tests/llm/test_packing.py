import math
import os
import random
import zlib

import numpy as np
import pytest

from alertlens.llm import packing as pk

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_round_trip_and_sequences_have_no_gaps(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(VOCABULARY)
    rnd = random.Random(2)
    alphabet = "abcdeéßñİ 0 19'!?.,-\n\t ́<|>$ 漢"
    texts = [None, "", " \n", "<|endoftext|> it's", "x" * 3000] + ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(900))) for _ in range(150)]
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)] + [(7, "again", 9)], "doc_id long, text string, length int")
    rows = pk.pack_documents(df, VOCABULARY, capacity=256, with_ids=True).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.length == len(r.ids) and r.start == r.piece * 256
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        if r.doc_id != 7:
            whole.setdefault(r.doc_id, []).extend(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts):
        assert i == 7 or whole[i] == plain.encode(t or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 256) + 1


@pytest.mark.parametrize("seed", range(20))
def test_local_search_keeps_pieces_and_never_adds_bins(seed):
    rnd = random.Random(seed)
    lengths = sorted((rnd.choice([rnd.randrange(1, 101), rnd.randrange(20, 60)]) for _ in range(rnd.randrange(1, 300))), reverse=True)
    first = pk.best_fit(lengths, 100)
    count = len(first)
    bins = pk.drain_bins(first, lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in b) <= 100 for b in bins) and len(bins) <= count


def test_local_search_exchanges_pieces():
    # No piece fits into a gap: only exchanges lead to 6+4 and 5+3+2.
    lengths = [6, 5, 4, 3, 2]
    assert len(pk.drain_bins([[0, 3], [1], [2, 4]], lengths, 10)) == 2


def test_local_search_reaches_all_underfull_sequences():
    # Best fit leaves thousands of 3 x 1030 and of 4 x 1010; two of each length fit together.
    lengths = [1030] * 25_000 + [1010] * 25_000
    bins = pk.drain_bins(pk.best_fit(lengths, 4096), lengths, 4096)
    assert len(bins) == 12_500 and sorted(i for b in bins for i in b) == list(range(50_000))
    assert all(sum(lengths[i] for i in b) <= 4096 for b in bins)


def test_empty_table(spark):
    assert pk.pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
