"""A trie of conversation prefixes: which conversations share their first turns, and what that saves.

Conversations are sorted by their turns and cut into shards of neighbours. A node
of the trie whose conversations lie in one shard is finished there. All others are
common prefixes of two neighbouring shards, the splitter paths. They form a small
trie of their own, the skeleton, which is sent to every task; each shard adds a
partial aggregate for its skeleton nodes, and one reduction combines them.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.session import checkpoint_root, work_path

KEY = 16  # bytes of a turn's digest
SHARD_TURNS = 500_000
PIECE_IDS = 50_000  # conversation ids in one piece of a skeleton node's list
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, bone long, parent_bone long, piece long, ids string")
_ROWS = 20_000


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: (conv_id, turns), its turns as digests of role and text with their words.

    ``turns`` has conv_id (long), turn, role and text; other columns are ignored.
    Turns are ordered by turn, null first; rows equal in turn follow their digests,
    so repeated rows stay as repeated turns. Null roles and texts count as empty.
    Rows without a conv_id belong to no conversation and are left out.
    """
    turn = F.struct(*_order(), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).alias("words"))
    found = turns.filter("conv_id is not null").select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("t")).alias("t"))
    return found.select("conv_id", F.transform("t", lambda t: F.struct(t["key"], t["words"])).alias("turns"))


def _order() -> tuple[Column, ...]:
    """What a conversation's turns are sorted by: null turns first, then by turn and digest."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return F.col("turn").isNotNull().alias("known"), F.col("turn"), F.unhex(F.md5(F.concat(F.md5(role), F.md5(text)))).alias("key")


@dataclass
class Skeleton:
    """The trie of prefixes that neighbouring shards share, with the shards that each one spans.

    The root is number 0. There are at most as many nodes as shards times the
    turns of the longest shared prefix.
    """

    parent: list[int] = field(default_factory=lambda: [-1])
    first: list[int] = field(default_factory=lambda: [0])
    last: list[int] = field(default_factory=lambda: [0])
    below: dict[tuple[int, bytes], int] = field(default_factory=dict)

    @classmethod
    def of(cls, shards: list[tuple[int, bytes, bytes]]) -> Skeleton:
        """From (shard, first path, last path) of all shards that hold rows, in order."""
        s = cls()
        s.first[0], s.last[0] = shards[0][0], shards[-1][0]
        for (left, _, end), (right, start, _) in zip(shards, shards[1:]):
            node = 0
            for d in range(shared_turns(end, start)):
                step = (node, start[d * KEY:(d + 1) * KEY])
                if step not in s.below:
                    s.below[step] = len(s.parent)
                    s.parent.append(node)
                    s.first.append(left)
                    s.last.append(right)
                node = s.below[step]
                s.last[node] = right
        return s


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // KEY
    d = 0
    while a[d:d + KEY] == b[d:d + KEY]:
        d += KEY
    return d // KEY


def shard_nodes(shard: int, rows: Iterable[tuple[bytes, list[int], int]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of ``_NODE`` for one shard, given its (path, words of each turn, conv_id) in order.

    Local nodes come out whole. A skeleton node gives what this shard adds to it;
    its own conversations follow as pieces of their sorted ids.
    """
    depth, parent, bone, words, low, convs = (array("q") for _ in range(6))
    hashes: dict[int, object] = {}
    pieces: list[tuple[int, int, str]] = []
    ids: list[str] = []
    open_nodes: list[int] = []
    before = None

    def add(above: int, number: int, n_words: int) -> None:
        open_nodes.append(len(depth))
        for column, value in zip((depth, parent, bone, words, low, convs),
                                 (len(open_nodes) - 1, above, number, n_words, 2**63 - 1, 0)):
            column.append(value)

    def close_piece() -> None:
        if ids:
            pieces.append((bone[open_nodes[-1]], len(pieces), ",".join(ids)))
            ids.clear()

    add(-1, 0, 0)
    for path, turn_words, conv in rows:
        if path != before:
            close_piece()
            common = shared_turns(before or b"", path)
            del open_nodes[common + 1:]
            for d in range(common, len(path) // KEY):
                above = open_nodes[-1]
                number = skeleton.below.get((bone[above], path[d * KEY:(d + 1) * KEY]), -1) if bone[above] >= 0 else -1
                add(above, number, turn_words[d])
            before = path
        node = open_nodes[-1]
        low[node] = min(low[node], conv)
        convs[node] += 1
        if bone[node] >= 0:
            ids.append(str(conv))
            if len(ids) == PIECE_IDS:
                close_piece()
        elif node in hashes:
            hashes[node].update(f",{conv}".encode())
        else:
            hashes[node] = hashlib.sha256(str(conv).encode())
    close_piece()

    n = len(depth)
    children, leaves, saved, inner = array("q", bytes(8 * n)), array("q", bytes(8 * n)), array("q", bytes(8 * n)), bytearray(n)
    for v in range(n - 1, -1, -1):  # a node comes after the one above it
        b = bone[v]
        begins, ends = b < 0 or skeleton.first[b] == shard, b < 0 or skeleton.last[b] == shard
        # conversations that end at a node are sorted before longer ones, so its last shard knows whether it has children
        leaves[v] += ends and not inner[v]
        saved[v] += (convs[v] - begins) * words[v]
        p = parent[v]
        if p >= 0:
            inner[p] = 1
            children[p] += begins
            convs[p] += convs[v]
            leaves[p] += leaves[v]
            saved[p] += saved[v]
            low[p] = min(low[p], low[v])
    for v in range(n):
        p, b = parent[v], bone[v]
        above = bone[p] if p >= 0 else -1
        yield (low[v], depth[v], None if above >= 0 or p < 0 else low[p], convs[v], children[v], leaves[v], saved[v],
               None if b >= 0 else hashes[v].hexdigest() if v in hashes else NO_ENDS,
               None if b < 0 else b, None if above < 0 else above, None, None)
    for b, place, text in pieces:
        yield (None,) * 8 + (b, None, place, text)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = _ROWS) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size or row[-1] is not None and len(held) >= 8:  # pieces are long
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _list_hashes(pieces: DataFrame) -> DataFrame:
    """(bone, ends_sha256): the digest of each node's pieces put together, read as a stream in their order."""
    def run(batches):
        node, digest = None, None
        done: list[tuple] = []
        for b in batches:
            for bone, ids in zip(b.column(0).to_pylist(), b.column(3)):
                text = ids.as_py().encode()
                if bone == node:
                    digest.update(b"," + text)
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = bone, hashlib.sha256(text)
        if digest:
            done.append((node, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                         names=["bone", "ends_sha256"])

    return (pieces.select("bone", "shard", "piece", "ids").repartition("bone")
            .sortWithinPartitions("bone", "shard", "piece").mapInArrow(run, "bone long, ends_sha256 string"))


def prefix_trie(paths: DataFrame, shards: int | None = None) -> DataFrame:
    """All nodes of the trie of ``paths``, the rows of :func:`conversation_paths`.

    A node is a distinct sequence of first turns; its members are the conversations
    that start with it. Returns for each node its smallest member and depth (together
    its key: the node's last turn is turn number depth of that conversation), the
    smallest member of the node above (null at the root), the members, children and
    leaves below it, the words that need not be read again when shared prefixes are
    read once, and the SHA-256 digest of the sorted, comma-joined ids of members
    that end there.

    Conversations without turns end at the root. Equal conversations share all their
    nodes. An empty table has no nodes. ``shards`` defaults to one for about
    ``SHARD_TURNS`` turns; a group of equal conversations of any size is spread over
    several by id. A conversation itself is one row and has to fit in a task.
    """
    spark = paths.sparkSession
    checkpoint_root(spark)
    flat = paths.select(
        F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), "")).alias("path"),
        F.transform("turns", lambda t: t["words"]).alias("words"), F.col("conv_id").cast("long").alias("conv_id"))
    if shards is None:
        stored = work_path(spark, "conversation_paths")
        flat.write.parquet(stored)
        flat = spark.read.parquet(stored)
        turns = flat.agg(F.sum(F.size("words") + 1)).first()[0] or 0
        shards = max(spark.sparkContext.defaultParallelism, -(-turns // SHARD_TURNS))
    in_order = (flat.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id())
                .sortWithinPartitions("path", "conv_id").checkpoint())
    ends = in_order.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").collect()  # two paths a shard
    if not ends:
        return spark.createDataFrame([], _NODE).drop("bone", "parent_bone", "piece", "ids")
    skeleton = Skeleton.of([(r[0], bytes(r[1]), bytes(r[2])) for r in ends])
    return _combine(spark, in_order, skeleton)


def _combine(spark: SparkSession, in_order: DataFrame, skeleton: Skeleton) -> DataFrame:
    sent = spark.sparkContext.broadcast(skeleton)
    out = spark.createDataFrame([], _NODE + ", shard int").schema
    kinds = {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32()}
    schema = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in out[:-1]])

    def run(batches):
        batches = iter(batches)
        head = next((b for b in batches if b.num_rows), None)
        if head is None:
            return
        shard = head.column(3)[0].as_py()

        rows = (row for b in chain([head], batches) for row in zip(*(b.column(i).to_pylist() for i in range(3))))
        for b in _batches(shard_nodes(shard, rows, sent.value), schema):
            yield b.append_column("shard", pa.array([shard] * b.num_rows, pa.int32()))

    stored = work_path(spark, "prefix_nodes")
    in_order.select("path", "words", "conv_id", "shard").mapInArrow(run, out).write.parquet(stored)
    nodes = spark.read.parquet(stored)
    parts = nodes.filter("bone is not null")
    bones = parts.filter("piece is null").groupBy("bone").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_bone").alias("parent_bone"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    bones = bones.join(_list_hashes(parts.filter("piece is not null")), "bone", "left").fillna(NO_ENDS, "ends_sha256")
    kept = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent_bone"]
    local = nodes.filter("bone is null")
    above = F.broadcast(parts.filter("piece is null").groupBy(F.col("bone").alias("parent_bone")).agg(
        F.min("conv_id").alias("above")))  # as many rows as the skeleton has nodes
    every = local.select(*kept, "parent_conv_id").unionByName(bones.select(*kept, F.lit(None).cast("long").alias("parent_conv_id")))
    return every.join(above, "parent_bone", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def turn_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add role and text of each node's last turn, from the turns that the trie was built on (null at the root)."""
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    found = turns.select("conv_id", F.struct(*_order(), role, text).alias("t"))
    found = found.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        "conv_id", F.posexplode("t").alias("at", "t")).select(
        "conv_id", (F.col("at") + 1).cast("long").alias("depth"), "t.role", "t.text")
    return nodes.join(found, ["conv_id", "depth"], "left")
