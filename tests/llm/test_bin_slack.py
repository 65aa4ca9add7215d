"""Packing of token ids into sequences. All texts here are made up for the tests."""

import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketrank.llm import bin_slack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "\x85a\xa0b", "It's É'LL 12,345 don't!!", "é ́x ΟΣ", "a " * 3000, "x" * 5000, "<|endoftext|> a<|ENDOFTEXT|> <|endoftext|>", "👩‍👩‍👧 ß İ", "日本語　テスト", "a~b ~ ~~", "~"]


def test_ids_equal_the_library(spark):
    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("ids", F.lit("x"))
    rows = bin_slack.pack_texts(docs, TOKENIZER, 1, 10**6, with_ids=True).orderBy("doc_id", "start").collect()
    for i, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert sum((r["ids"] for r in rows if r["doc_id"] == i), []) == ids, text
        assert {r["row_length"] for r in rows if r["doc_id"] == i} == {len(ids)}


def test_a_small_word_table_changes_nothing():
    rng = random.Random(1)
    texts = pa.array([" ".join(rng.choice("abcdef") * rng.randint(1, 4) for _ in range(30)) for _ in range(50)])
    whole, small = ([i for i, _ in bin_slack.WordIds(TOKENIZER, n).encode(texts)] for n in (1000, 3))
    assert np.array_equal(np.concatenate(whole), np.concatenate(small))
    library = Tokenizer.from_file(TOKENIZER)
    assert np.concatenate(whole).tolist() == sum((library.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()), [])


def test_fullest_subset_equals_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        counts = np.zeros(41, int)
        for _ in range(rng.randint(0, 4)):
            counts[rng.randint(1, 40)] = rng.randint(1, 5)
        room = rng.randint(0, 40)
        sums = {0}
        for n in np.flatnonzero(counts):
            sums = {s + n * k for s in sums for k in range(counts[n] + 1)}
        used = bin_slack.fullest(room, counts)
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= room)
        assert all(0 < k <= counts[n] for n, k in used.items())


def check(rows, texts, capacity):
    """Every id once, sequences without gaps or padding."""
    docs, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == r["length"] > 0 and r["row_length"] == len(texts[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        docs[r["doc_id"]].append((r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, ids in enumerate(texts):
        parts = sorted(docs[i])
        assert sum((p for _, p in parts), []) == (ids or []) and [s for s, _ in parts] == np.cumsum([0, *(len(p) for _, p in parts)])[:-1].tolist()
    assert sorted(sequences) == list(range(len(sequences)))
    short = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == capacity or at < capacity and at & at - 1 == 0
        short += at < capacity
    return short, sum(len(p) > 1 for p in docs.values())


@pytest.mark.parametrize("block", [200, 10**6])
@pytest.mark.parametrize("lengths", ["mixed", "equal", "tiny", "none"])
def test_every_id_lies_in_one_piece(spark, monkeypatch, lengths, block):
    monkeypatch.setattr(bin_slack, "BLOCK_IDS", block)
    rng = random.Random(3)
    n = {"mixed": [rng.randint(0, 150) for _ in range(400)], "equal": [41] * 400, "tiny": [1, 0, 2], "none": [0]}[lengths]
    texts = [None, *([rng.randrange(50000) for _ in range(k)] for k in n)]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, ids array<int>, offset int").repartition(3)
    rows = bin_slack.number_sequences(bin_slack.pack_sequences(df, 64)).collect()
    short, _ = check(rows, texts, 64)
    assert short <= 3 * 6


def test_most_documents_stay_whole(spark):
    rng = random.Random(4)
    texts = [[1] * int(min(rng.lognormvariate(3.5, 0.8), 64) + 1) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, ids array<int>").coalesce(1)
    rows = bin_slack.number_sequences(bin_slack.pack_sequences(df, 128)).collect()
    assert check(rows, texts, 128)[1] < 30


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bin_slack.number_sequences(bin_slack.pack_texts(df, TOKENIZER, 1, 64)).count() == 0
