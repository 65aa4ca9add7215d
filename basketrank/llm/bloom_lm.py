"""Language-model scores from log-frequency Bloom filters.

A filter holds counts in logarithmic steps: an item counted n times is entered
once for every step up to n, so its count is read back by probing step after
step until one is missing. One filter holds word counts, another the counts of
word pairs. They grow with the corpus, in blocks of bounded size that are
broadcast one by one; a task has one block in memory at a time and looks up the
words of many texts in it. A text's probability
interpolates the two; the weight is the one under which the training texts,
each left out of the counts, are likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.llm.words import WordHasher, mix
from basketrank.session import work_path

END = np.uint64(0x5851F42D4C957F2D)  # stands for a text's end, also before its first word
HASHES = 3
BITS_PER_ITEM = HASHES / np.log(2)
SEGMENT_ROWS = 2_000_000
HEAD_WORDS = 1 << 18
WEIGHTS = (0.003, 0.01, 0.03, 0.1, 0.25, 0.5)
BLOCK_MB = 96  # the largest part of a filter that is in memory at once
GATHER_WORDS = 1 << 22  # looked up together if a filter has several blocks
U = np.uint64


@dataclass
class CountFilter:
    """Counts as steps of ``2 ** (step / per_doubling)``, in blocks of as many segments of equal size.

    ``bits`` are those of one block.
    """
    blocks: int
    segments: int
    segment_bits: int
    per_doubling: int
    bits: np.ndarray | None = None

    def start(self, step: int) -> int:
        """Least count that has this step (from 0)."""
        return int(np.ceil(2 ** (step / self.per_doubling) - 1e-9))

    def places(self, keys: np.ndarray, step: int) -> np.ndarray:
        """Bit numbers within the segment, one row for each hash."""
        return np.stack([mix(keys + U((step * HASHES + i + 1) * 0x9E3779B97F4A7C15 % 2**64)) % U(self.segment_bits)
                         for i in range(HASHES)])

    def segment(self, keys: np.ndarray) -> np.ndarray:
        """Numbers that run through all blocks."""
        return ((keys >> U(32)) % U(self.blocks * self.segments)).astype(np.int64)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts of distinct keys of the block in ``bits``, as the middle of the highest step found; 0 if none is."""
        out, at, step = np.zeros(len(keys)), np.arange(len(keys)), 0
        base = self.segment(keys) % self.segments * self.segment_bits
        while len(at):
            places = self.places(keys[at], step).astype(np.int64) + base[at]
            held = np.ones(len(at), bool)
            for p in places:
                held &= (self.bits[p >> 3] >> (p & 7).astype(np.uint8) & 1).astype(bool)
            at = at[held]
            low, high = self.start(step), max(self.start(step), self.start(step + 1) - 1)
            out[at] = (low + high) / 2
            step += 1
        return out

    def counts_in(self, blocks: list[Broadcast], keys: np.ndarray) -> np.ndarray:
        """Counts of distinct keys of any block; of several blocks none stays in memory."""
        if len(blocks) == 1:
            return replace(self, bits=blocks[0].value).counts(keys)
        out, block = np.zeros(len(keys)), self.segment(keys) // self.segments
        for number, held in enumerate(blocks):
            at = np.flatnonzero(block == number)
            if len(at):
                path = getattr(held, "_path", None)  # ``value`` would keep what it has read
                bits = held.load_from_path(path) if path else held.value
                out[at] = replace(self, bits=bits).counts(keys[at])
                del bits
        return out


def _packed(keys: np.ndarray, n: np.ndarray, plan: CountFilter) -> pa.RecordBatch:
    """Keys and counts as one row for each segment."""
    seg = plan.segment(keys)
    order = np.argsort(seg, kind="stable")
    keys, n, seg = keys[order], n[order], seg[order]
    at = np.flatnonzero(np.diff(seg, prepend=-1))
    ends = np.append(at[1:], len(seg))
    return pa.RecordBatch.from_arrays(
        [pa.array(seg[at], pa.int64()), pa.array([keys[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
         pa.array([n[a:b].astype(np.uint32).tobytes() for a, b in zip(at, ends)], pa.binary())],
        names=["segment", "keys", "n"])


def build_filter(packed: DataFrame, plan: CountFilter) -> Iterator[np.ndarray]:
    """Add up the counts of each segment and set its bits; the driver gets the finished bits, block by block."""
    def fill(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, U) for x in table.column("keys").to_pylist()])
        n = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("n").to_pylist()])
        order = np.argsort(keys)
        keys = keys[order]
        at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, n, step = keys[at], np.add.reduceat(n[order].astype(np.int64), at), 0
        bits = np.zeros(plan.segment_bits, bool)
        while (more := n >= plan.start(step)).any():
            keys, n = keys[more], n[more]
            bits[plan.places(keys, step).ravel().astype(np.int64)] = True
            step += 1
        return pa.table({"segment": pa.array([table.column("segment")[0].as_py()], pa.int64()),
                         "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    size = plan.segment_bits // 8
    rows = packed.groupBy("segment").applyInArrow(fill, "segment long, bits binary")
    if plan.blocks > 1:
        path = work_path(packed.sparkSession, "filter_segments")
        rows.write.parquet(path)
        rows = packed.sparkSession.read.parquet(path).orderBy("segment")
    rows = rows.toLocalIterator()
    row = next(rows, None)
    for block in range(plan.blocks):
        out = np.zeros(plan.segments * size, np.uint8)
        while row is not None and row[0] // plan.segments == block:
            at = row[0] % plan.segments * size
            out[at:at + size] = np.frombuffer(row[1], np.uint8)
            row = next(rows, None)
        yield out


def _plan(rows: int, items: float, per_doubling: int) -> CountFilter:
    """A filter for ``items`` steps of a table of ``rows`` counts, in blocks of about BLOCK_MB at most."""
    blocks = max(1, int(np.ceil(items * BITS_PER_ITEM / (BLOCK_MB * 8e6))))
    segments = max(1, -(-rows // (SEGMENT_ROWS * blocks)))
    bits = int(items * BITS_PER_ITEM / (segments * blocks))
    return CountFilter(blocks, segments, max(1024, -(-bits // 64) * 64), per_doubling)


def _tokens(hashes: np.ndarray, per_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with an end after each text, and the row each belongs to."""
    return (np.insert(hashes, np.cumsum(per_row), END), np.repeat(np.arange(len(per_row)), per_row + 1))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    before = np.append(END, tokens[:-1])  # the token before a text's first is the last text's end
    return mix(before * U(0xD6E8FEB86659FD93) + tokens)


def _count(texts: DataFrame, of, plan: CountFilter | None) -> DataFrame:
    """Counts by key within batches: rows of (key, n), or packed for a filter."""
    def run(batches):
        hasher = WordHasher()
        for b in batches:
            keys = [of(_tokens(h, n)[0]) for _, h, n in hasher.slices(b.column(0))]
            if keys:
                keys, n = np.unique(np.concatenate(keys), return_counts=True)
                yield _packed(keys, n, plan) if plan else pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])
    return texts.select("text").mapInArrow(
        run, "segment long, keys binary, n binary" if plan else "key long, n long")


@dataclass
class BloomModel:
    total: int
    distinct: int
    head: np.ndarray  # most frequent words, sorted, at most HEAD_WORDS
    head_counts: np.ndarray
    words: CountFilter
    pairs: CountFilter

    def base(self, n: np.ndarray) -> np.ndarray:
        return (n + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Counts of the most frequent words, -1 for others."""
        at = np.minimum(np.searchsorted(self.head, words), len(self.head) - 1)
        return np.where(self.head[at] == words, self.head_counts[at], -1) if len(self.head) else np.full(len(words), -1)

    def counts(self, tokens: np.ndarray, words: list[Broadcast], pairs: list[Broadcast]) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the end and all tokens, and of each token with the one before it."""
        keys, at = np.unique(np.append(END, tokens), return_inverse=True)
        n = self.words.counts_in(words, keys)[at]
        keys, at = np.unique(_pairs(tokens), return_inverse=True)
        return n, self.pairs.counts_in(pairs, keys)[at]

    def probabilities(self, n: np.ndarray, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token under each weight: with all counts, and with its own text left out."""
        own, before = n[1:], n[:-1]
        out = []
        for less in (0, 1):
            pair = np.clip((both - less) / np.maximum(before - less, 1), 0, 1)
            single = self.base(np.clip(own - less, 0, self.total))  # counts are rough, a probability is below 1
            out.append(np.stack([np.log10(w * pair + (1 - w) * single) for w in WEIGHTS]))
        return out[0], out[1]


def fit_bloom_model(texts: DataFrame) -> tuple[BloomModel, list[Broadcast], list[Broadcast], DataFrame]:
    """The model of all texts (column text; null counts as empty), the blocks of its word and its pair
    filter, and the exact word counts (key, n)."""
    spark = texts.sparkSession
    path = work_path(spark, "word_counts")
    _count(texts, lambda t: t, None).groupBy("key").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    steps = 4
    total, distinct, items = counts.select(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("n"),
        F.coalesce(F.sum(F.floor(F.log2("n") * steps) + 1), F.lit(0))).first()
    head = np.array([tuple(r) for r in counts.orderBy(F.desc("n"), "key").limit(HEAD_WORDS).toLocalIterator()],
                    np.int64).reshape(-1, 2)
    keys = head[:, 0].copy().view(U)
    order = np.argsort(keys)

    word_plan, pair_plan = _plan(distinct, items, steps), _plan(total, total, 1)

    def pack(batches):
        for b in batches:
            if b.num_rows:
                yield _packed(b.column(0).to_numpy().view(U), b.column(1).to_numpy().clip(max=2**32 - 1), word_plan)

    words = _shared(spark, counts.select("key", "n").mapInArrow(pack, "segment long, keys binary, n binary"), word_plan)
    pairs = _shared(spark, _count(texts, _pairs, pair_plan), pair_plan)
    return BloomModel(total, distinct, keys[order], head[:, 1][order], word_plan, pair_plan), words, pairs, counts


def _shared(spark: SparkSession, packed: DataFrame, plan: CountFilter) -> list[Broadcast]:
    return [spark.sparkContext.broadcast(bits) for bits in build_filter(packed, plan)]


def _gathered(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]]:
    """Slices of texts (doc_id and training, tokens, words per row), in lists of at least so many tokens."""
    hasher, out, size = WordHasher(), [], 0
    for b in batches:
        for row, hashes, per_row in hasher.slices(b.column(1)):
            out.append((b.select([0, 2]).slice(row, len(per_row)), _tokens(hashes, per_row)[0], per_row))
            size += len(out[-1][1])
            if size >= least:
                yield out
                out, size = [], 0
    if out:
        yield out


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text under a model of the texts for which ``training`` holds.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score; each row of ``docs`` gives one. Null texts count as empty: their one
    token is the end. Without training rows every count is 0.

    The counts of the most frequent words are looked up in place; all others
    are joined with the table of exact counts.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training"))
    model, words, pairs, counts = fit_bloom_model(docs.filter("training"))
    shared = spark.sparkContext.broadcast(model)  # HEAD_WORDS counts
    least = GATHER_WORDS if len(words) + len(pairs) > 2 else 1

    def score(batches):
        model = shared.value
        for slices in _gathered(batches, least):
            all_n, all_both = model.counts(np.concatenate([tokens for _, tokens, _ in slices]), words, pairs)
            end = 0
            for part, tokens, per_row in slices:
                at, end = end, end + len(tokens)
                starts = np.cumsum(per_row + 1) - per_row - 1
                n = model.exact(tokens)
                full, apart = (np.add.reduceat(x, starts, axis=1).T for x in model.probabilities(all_n[at:end + 1], all_both[at:end]))
                rare = n < 0
                rare_ends = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int64), starts)))
                log = np.where(rare, 0.0, np.log10(model.base(np.maximum(n, 0))))
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, len(x) * len(WEIGHTS) + 1, len(WEIGHTS)), pa.int32()),
                                                  pa.array(x.ravel())) for x in (full, apart)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(per_row + 1),
                     pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)), pa.array(np.add.reduceat(log, starts)),
                     *lists, pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(tokens[rare].view(np.int64)))],
                    names=["doc_id", "training", "n_tokens", "known", "base", "full", "apart", "rare"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    path = work_path(spark, "text_scores")
    docs.select("doc_id", "text", "training").mapInArrow(
        score, f"doc_id {doc_type}, training boolean, n_tokens long, known long, base double, full array<double>, "
               "apart array<double>, rare array<long>").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    sums = scored.filter("training").select(*[F.sum(F.col("apart")[i]) for i in range(len(WEIGHTS))]).first()
    best = int(np.argmax([s if s is not None else 0.0 for s in sums]))

    rare = (scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
            .join(counts, "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / (model.total + 0.5 * (model.distinct + 1))))
        .alias("rare_base")))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), F.col("full")[best].alias("score"))
