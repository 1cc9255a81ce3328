"""Token ids written to files and read back. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm.id_coder import BLOCK, MAX_ID, decode_ids, encode_ids
from cohortkit.llm.id_files import Encoder, encode_texts, read_ids, write_ids

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def tokenizer_path(name=BYTES):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_coder_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [0], [MAX_ID] * 3, [0] * (BLOCK + 1), rng.integers(0, MAX_ID + 1, 2 * BLOCK),
                rng.zipf(1.3, 3 * BLOCK + 7) % 50_000):
        ids = np.asarray(ids, np.int64)
        blocks = encode_ids(ids)
        assert len(blocks) == -(-len(ids) // BLOCK)
        assert np.array_equal(decode_ids(blocks, len(ids)), ids)
    with pytest.raises(ValueError, match="between 0"):
        encode_ids(np.array([MAX_ID + 1]))


def test_coder_learns_repeated_ids():
    phrase = np.random.default_rng(2).integers(0, 50_000, 60)
    size = sum(map(len, encode_ids(np.tile(phrase, 100))))
    assert size < 6000 * 2 / 8  # an eighth of two bytes an id


def test_coder_blocks_learn_from_each_other():
    phrase = np.random.default_rng(4).integers(0, 50_000, 1000)
    assert sum(map(len, encode_ids(np.tile(phrase, 100)))) < 100_000 / 8  # a bit an id


def test_known_pieces_are_not_encoded_again(monkeypatch):
    encoder, seen = Encoder(Tokenizer.from_file(tokenizer_path())), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda pieces: seen.extend(pieces) or encode(pieces))
    first = encode_texts(encoder, [b"one two, three", b"two\nfour 44"])[0]
    assert np.array_equal(encode_texts(encoder, [b"one two, three", b"two\nfour 44"])[0], first)
    assert len(seen) == len(set(seen))


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(name):
    rng, tokenizer = random.Random(3), Tokenizer.from_file(tokenizer_path(name))
    parts = ["a", "The", "  ", " ", " ", " ", "\n", "é", " ", "'s", "1", "!?", "\t", "字", "x y", "<|endoftext|>"]
    parts += ["Ünï", "×", "÷", ",", "\"", "#", "a.\nB", "it's"]
    for _ in range(500):
        texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5)]
        ids, sizes = encode_texts(tokenizer, [t.encode() for t in texts])
        want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert ids.tolist() == [i for one in want for i in one]
        assert sizes.tolist() == [len(one) for one in want]


def test_files_give_back_all_documents_in_order(spark, scratch):
    rows = [(5, "five words are in here"), (3, None), (9, ""), (1, "!" * 9), (4, "la " * 20_000), (None, "nameless"),
            (5, "another fifth"), (5, "another fifth")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, start int, ids int")
    write_ids(docs, tokenizer_path(), f"{scratch}/ids")
    got = sorted(read_ids(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_file(tokenizer_path()), 0
    texts = {}
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == at and ids[-1] == 0
        at += len(ids)
        texts.setdefault(row.doc_id, []).append(tokenizer.decode(ids[:-1]))
    assert [r.doc_id for r in got] == [None, 1, 3, 4, 5, 5, 5, 9]
    assert {k: sorted(v) for k, v in texts.items()} == {
        k: sorted(t or "" for i, t in rows if i == k) for k in {i for i, _ in rows}}


def test_no_documents_make_no_ids(spark, scratch):
    write_ids(spark.createDataFrame([], "doc_id string, text string"), tokenizer_path(), f"{scratch}/ids")
    assert read_ids(spark, f"{scratch}/ids").count() == 0


def test_damage_is_found(spark, scratch):
    write_ids(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), tokenizer_path(), f"{scratch}/ids")
    rows = spark.read.parquet(f"{scratch}/ids").withColumn("checksums", F.transform("checksums", lambda c: c + 1))
    rows.write.parquet(f"{scratch}/damaged")
    with pytest.raises(PySparkException, match="damaged block"):
        read_ids(spark, f"{scratch}/damaged").collect()
