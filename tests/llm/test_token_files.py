import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertlens.llm import token_files as tf
from alertlens.session import scratch_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_crc(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> int:
    crc = plain_crc(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_equal_those_computed_bit_by_bit():
    assert plain_crc(b"123456789") == 0xE3069283  # the published check value
    rnd = random.Random(1)
    strings = [rnd.randbytes(2 * n) for n in [1, 2, 3, 31, 32, 33, 64, 65, 1000, 5000, 1, 7]]
    found = tf.masked_checksums(np.frombuffer(b"".join(strings), "<u2"), np.array([len(s) // 2 for s in strings]))
    assert found.tolist() == [masked(s) for s in strings]


def test_files_hold_every_document_in_order_and_read_back_in_any_order(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(VOCABULARY)
    rnd = random.Random(5)
    texts = [None, "", " \n", "x" * 3000, "a b " * 50_000] + [" ".join(rnd.choices(["It's", "été", "42", "漢字", "<|x|>", "the"], k=rnd.randrange(60))) for _ in range(200)]
    rows = [(3 * i - 30, t, "clash", i) for i, t in enumerate(texts)] + [(0, "again", "clash", 0), (None, "no id", "clash", 0), (None, "no id", "clash", 0)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, offset long").repartition(5)
    folder = scratch_path(spark, "tokens")
    index = tf.write_token_files(docs, folder, VOCABULARY)
    found = tf.read_token_files(index, folder).collect()
    found.sort(key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    expected = {}
    for i, text, *_ in rows:
        expected.setdefault(i, []).append(plain.encode(text or "", add_special_tokens=False).ids + [1])
    end = 0
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        expected[r.doc_id].remove(ids)
        assert r.start == end and r.n_tokens == len(ids)
        end += len(ids)
    # Every file is a gapless run of records, each framed with its length and checksums.
    for name in {r.file for r in found}:
        with open(os.path.join(folder, name), "rb") as f:
            data, at = f.read(), 0
        for r in sorted((r for r in found if r.file == name), key=lambda r: r.offset):
            size = int.from_bytes(data[at : at + 8], "little")
            body = data[at + 12 : at + 12 + size]
            assert r.offset == at and r.bytes == size + 16
            if size < 10_000:
                assert int.from_bytes(data[at + 8 : at + 12], "little") == masked(data[at : at + 8])
                assert int.from_bytes(data[at + 12 + size : at + 16 + size], "little") == masked(body)
            assert np.frombuffer(body, "<u2").tolist() == np.frombuffer(r.ids, "<u4").tolist()
            at += size + 16
        assert at == len(data)
    shuffled = tf.read_token_files(tf.token_index(spark, folder).where("n_tokens > 1"), folder, shuffle_seed=4).collect()
    assert [r.start for r in shuffled] != sorted(r.start for r in shuffled)
    assert {(r.start, bytes(r.ids)) for r in shuffled} == {(r.start, bytes(r.ids)) for r in found if r.n_tokens > 1}


def test_damaged_records_are_reported(spark):
    folder = scratch_path(spark, "tokens")
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text")).coalesce(1)
    index = tf.write_token_files(docs, folder, VOCABULARY)
    name = index.first().file
    with open(os.path.join(folder, name), "r+b") as f:
        f.seek(13)
        byte = f.read(1)
        f.seek(13)
        f.write(bytes([byte[0] ^ 1]))
    with pytest.raises(Exception, match=name):
        tf.read_token_files(index, folder).collect()


def test_large_vocabularies_take_four_bytes():
    ids, counts = np.array([70_000, 1, 5], "<u4"), np.array([2, 1])
    data = tf.framed(ids, counts).tobytes()
    assert data[:8] == (8).to_bytes(8, "little") and data[12:20] == ids[:2].tobytes()
    assert int.from_bytes(data[20:24], "little") == masked(ids[:2].tobytes())


def test_empty_table(spark):
    folder = scratch_path(spark, "tokens")
    index = tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, VOCABULARY)
    assert tf.read_token_files(index, folder).count() == 0
