"""Near-duplicate texts by a chosen-path Jaccard similarity join.

A text is the set of its runs of five words. In each run of the join every set
is split on a few tokens drawn by a hash that all sets share, so that similar
sets tend to draw the same ones; a path of such tokens names a bucket. Buckets
that are still large are split once more, and within a bucket all sets are
compared exactly. There are as many runs as the target recall needs.

Texts with equal sets form one class and take part once, so exact copies cost
nothing. Buckets that stay large are compared block by block in separate tasks.
Links leave a task as counts and as the connected groups it has seen, never as
pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.llm.words import WordHasher, mix
from basketrank.session import checkpoint_root, work_path

WORDS = 5
LEVELS = 3
DRAWN = 2.0  # tokens that a set draws at each level, on average
SPLIT_ABOVE = 200
BLOCK = 1000
_COLUMNS = 2048


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair of just this similarity has met with the wanted probability.

    Such a pair shares a drawn token at one level with probability of at least
    1 - exp(-DRAWN * similarity).
    """
    meet = (1 - math.exp(-DRAWN * similarity)) ** LEVELS
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def shingle_sets(hashes: np.ndarray, per_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of five words of each text as 32-bit numbers in order, and how many each has.

    A text of one to four words has one: all its words.
    """
    starts = np.cumsum(per_row) - per_row
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    for i in range(WORDS):
        ahead = np.zeros(n, np.uint64)
        ahead[:n - i] = hashes[i:]
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + ahead
    row = np.repeat(np.arange(len(per_row)), per_row)
    place = np.arange(n) - starts[row]
    keep = place <= np.maximum(per_row[row] - WORDS, 0)
    for size in range(1, WORDS):  # words after a short text's end do not count
        first = starts[per_row == size]
        rolled[first] = size
        for i in range(size):
            rolled[first] = rolled[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[first + i]
    keys = np.unique(row[keep].astype(np.uint64) << np.uint64(32) | mix(rolled[keep]) >> np.uint64(32))
    return keys.astype(np.uint32), np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(per_row))


def _classes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set."""
    ends = np.cumsum(sizes)
    sums = np.append(np.uint64(0), np.cumsum(mix(tokens.astype(np.uint64) + np.uint64(0xA5A5A5A5A5A5))))
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _draws(tokens: np.ndarray, sizes: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that each set draws for each slot (run and level), as slot * 2**32 + token, and how many."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    limit = np.minimum(DRAWN * 2**32 / np.maximum(sizes, 1), 2**32 - 1).astype(np.uint32)[row]
    rows, drawn = [], []
    for slot, factor in enumerate(np.random.default_rng(7).integers(1, 2**31, slots) * 2 + 1):
        h = tokens * np.uint32(factor)
        at = np.flatnonzero((h ^ h >> np.uint32(15)) * np.uint32(0x85EBCA6B) <= limit)
        rows.append(row[at])
        drawn.append(tokens[at].astype(np.int64) + (slot << 32))
    rows, drawn = np.concatenate(rows), np.concatenate(drawn)
    return drawn[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(sizes))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _sets(docs: DataFrame, slots: int) -> DataFrame:
    """For each document doc_id and class, with its draws (slots > 0) or its tokens."""
    def run(batches):
        hasher = WordHasher()
        for b in batches:
            for at, hashes, per_row in hasher.slices(b.column(1)):
                tokens, sizes = shingle_sets(hashes, per_row)
                values = _draws(tokens, sizes, slots) if slots else (tokens.view(np.int32), sizes)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(at, len(sizes)), pa.array(_classes(tokens, sizes), mask=sizes == 0), _lists(*values)],
                    names=["doc_id", "class", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, class long, tokens array<{'long' if slots else 'int'}>")


def _buckets(classes: DataFrame, runs: int) -> DataFrame:
    """(class, bucket, members) of all buckets with at least two classes.

    Similar texts meet many times; of buckets with the same members that are
    compared one is kept. Those to be split again draw other tokens in each run,
    so there one of each run is kept.
    """
    spark = classes.sparkSession

    def of(level):
        return lambda x: F.pmod(F.shiftright(x, 32), F.lit(LEVELS)) == level

    def longer(rows, level):
        return (rows.withColumn("token", F.explode(F.filter("tokens", of(level))))
                .withColumn("bucket", F.xxhash64("bucket", "token")).drop("token"))

    rows = classes.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))).select(
        "class", "run", F.col("run").cast("long").alias("bucket"),
        F.expr(f"filter(tokens, x -> shiftright(x, 32) div {LEVELS} = run)").alias("tokens"))
    rows, done = longer(longer(rows, 0), 1).withColumn("tokens", F.filter("tokens", of(2))), []
    for level in range(1, LEVELS):
        last = level == LEVELS - 1
        compared = F.lit(last) | (F.col("members") <= SPLIT_ABOVE)
        sizes = rows.groupBy("bucket").agg(
            F.count("*").alias("members"), F.bit_xor("class").alias("a"), F.bit_xor(F.xxhash64("class")).alias("b"),
            F.min("run").alias("run")
        ).filter("members > 1").groupBy("members", "a", "b", F.when(~compared, F.col("run")).alias("split")).agg(
            F.min("bucket").alias("bucket")).drop("a", "b", "split")
        path = work_path(spark, "buckets")
        rows.join(sizes, "bucket").write.parquet(path)
        rows = spark.read.parquet(path)
        done.append(rows.filter(compared).select("class", "bucket", "members"))
        if not last:
            rows = longer(rows.filter(~compared).drop("members"), level + 1)
    return done[0].unionByName(done[1])


def _overlaps(lists: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of common elements of each left and each right list."""
    out = np.zeros((len(left), len(right)), np.float32)
    _, at, n = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    number = np.where(n > 1, np.cumsum(n > 1) - 1, -1)[at]
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])[number >= 0]
    number = number[number >= 0]
    order = np.argsort(number, kind="stable")
    row, number = row[order], number[order]
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, _COLUMNS):
        part = slice(*np.searchsorted(number, [start, start + _COLUMNS]))
        held = np.zeros((len(lists), min(_COLUMNS, int(number[-1]) + 1 - start)), np.float32)
        held[row[part], number[part] - start] = 1
        out += held[left] @ held[right].T
    return out


def compare(bucket: int, block: int, ids: np.ndarray, tokens: list[np.ndarray], buckets: list[np.ndarray],
            blocks: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within a bucket: (class, smallest class of its group here, links found here first).

    ``block`` is one block number, or two as first * 2**16 + second; only
    pairs between those two are compared. A pair that shares several buckets
    counts in the one with the smallest number.
    """
    first, second = block >> 16, block & 0xFFFF
    left, right = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
    sizes = np.array([len(t) for t in tokens], np.float32)
    common = _overlaps(tokens, left, right)
    similar = common >= similarity * (sizes[left][:, None] + sizes[right] - common) - 1e-4
    if first == second:
        np.fill_diagonal(similar, False)
    if not similar.any():
        return ids[:0], ids[:0], ids[:0]
    new = similar & (_overlaps([b[b < bucket] for b in buckets], left, right) == 0)
    links = np.zeros(len(ids), np.int64)
    links[left] += new.sum(1)
    if first != second:
        links[right] += new.sum(0)
    root = np.arange(len(ids))
    order = np.argsort(ids)
    root[order] = np.arange(len(ids))  # groups take the smallest id
    while True:
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(similar, root[right], len(ids)).min(1))
        root[right] = np.minimum(root[right], np.where(similar, root[left][:, None], len(ids)).min(0))
        if (before == root).all():
            break
    at = np.union1d(left[similar.any(1)], right[similar.any(0)])
    return ids[at], ids[order][root[at]], links[at]


def _compare_groups(rows: DataFrame, similarity: float) -> DataFrame:
    """Compare the rows (bucket, pair, class, block, tokens, buckets) of each bucket and pair of blocks."""
    def work(table: pa.Table):
        ids = table.column("class").to_numpy()
        _, at = np.unique(ids, return_index=True)
        lists = []
        for name in ("tokens", "buckets"):
            column = table.column(name).combine_chunks()
            ends, values = column.offsets.to_numpy(), column.values.to_numpy()
            lists.append([values[ends[i]:ends[i + 1]] for i in at])
        return compare(table.column("bucket")[0].as_py(), table.column("pair")[0].as_py(), ids[at], *lists,
                       table.column("block").to_numpy()[at], similarity)

    def run(batches):
        rest = None
        for b in batches:
            if not b.num_rows:
                continue
            table = pa.Table.from_batches([b]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([b])])
            bucket, pair = table.column("bucket").to_numpy(), table.column("pair").to_numpy()
            cuts = np.append(0, np.flatnonzero((bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])) + 1)
            yield from found(table, cuts)
            rest = table.slice(cuts[-1])  # may go on in the next batch
        if rest is not None:
            yield from found(rest, np.array([0, rest.num_rows]))

    def found(table, cuts):
        out = [r for a, b in zip(cuts, cuts[1:]) if b - a > 1 for r in [work(table.slice(a, b - a))] if len(r[0])]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                             names=["class", "root", "links"])

    return (rows.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
            .mapInArrow(run, "class long, root long, links long"))


def connected(edges: DataFrame) -> DataFrame:
    """(class, group) for all ends of ``edges`` (class, root): group is the smallest connected class."""
    checkpoint_root(edges.sparkSession)
    both = edges.select("class", "root").union(edges.select("root", "class")).filter("class != root").distinct().checkpoint()
    labels = both.groupBy("class").agg(F.least(F.min("root"), F.col("class")).alias("group")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("class").alias("root"), "group"), "root").groupBy("class").agg(
            F.min("group").alias("near"))
        step = labels.join(near, "class").select("class", "group", F.least("group", "near").alias("next"))
        jump = labels.select(F.col("class").alias("next"), F.col("group").alias("far"))
        step = step.join(jump, "next", "left").select(
            "class", "group", F.least("next", F.coalesce("far", "next")).alias("next")).checkpoint()
        labels = step.select("class", F.col("next").alias("group"))
        if not step.filter("next != group").take(1):
            return labels


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Group of near duplicates of every document.

    Returns for each row of ``docs``: doc_id, group_id (smallest doc_id of all
    documents connected by links), copies (documents with the same word runs,
    itself included) and links (different texts of at least this similarity).
    Texts without words, null ones included, are not copies of anything: their
    group_id is their own doc_id. ``recall`` is the share of links expected at
    the lowest similarity; closer texts are found more surely.
    """
    spark = docs.sparkSession
    runs = runs_for(similarity, recall)
    path = work_path(spark, "classes")
    _sets(docs, runs * LEVELS).write.parquet(path)
    members = spark.read.parquet(path)
    path = work_path(spark, "distinct_classes")
    members.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("tokens").alias("tokens")).write.parquet(path)
    classes = spark.read.parquet(path)

    buckets = _buckets(classes.select("class", "tokens"), runs)
    own = buckets.groupBy("class").agg(F.sort_array(F.collect_set(F.struct("bucket", "members"))).alias("in"))
    chosen = own.join(classes.select("class", "doc_id"), "class")
    sets = _sets(docs, 0).join(chosen.withColumnRenamed("doc_id", "chosen"), "class").filter(
        F.col("doc_id").eqNullSafe(F.col("chosen")))
    rows = sets.select("class", "tokens", F.col("in.bucket").alias("buckets"), F.explode("in").alias("b")).select(
        "class", "tokens", "buckets", "b.bucket", F.ceil(F.col("b.members") / BLOCK).cast("int").alias("blocks"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda o: F.least(o, F.col("block")) * 65536 + F.greatest(o, F.col("block")))
    path = work_path(spark, "links")
    _compare_groups(rows.withColumn("pair", F.explode(pair)).drop("blocks"), similarity).write.parquet(path)
    found = spark.read.parquet(path)

    groups = connected(found).join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
    named = classes.select("class", "doc_id", "copies").join(groups, "class", "left").withColumn(
        "group", F.coalesce("group", "class"))
    names = named.groupBy("group").agg(F.min("doc_id").alias("group_id"))
    named = named.join(names, "group").select("class", "group_id", "copies", F.coalesce("links", F.lit(0)).alias("links"))
    return members.select("doc_id", "class").join(named, "class", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("links", F.lit(0)).alias("links"))
