"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring; a row starts at the position its key
hashes to and belongs to the shard of the next point clockwise. A shard takes
no more than its share of all rows, times one plus ``slack``; rows that find it
full go on clockwise to the next shard with room. The ring has a fixed number
of positions, so the walk is planned over one count per position, whatever the
number of rows, and the rows then only need their rank within their position.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIONS = 1 << 16


def _ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Points as (position, shard) in ring order. They depend on the shard's number only, so a
    new shard adds points and moves none."""
    def at(shard, node):
        return int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % POSITIONS
    return sorted((at(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard. Without slack they add up to ``rows`` and differ by one at most."""
    if slack <= 0:
        return [rows // shards + (s < rows % shards) for s in range(shards)]
    return [-int(-(1 + slack) * rows // shards)] * shards


def plan_walk(counts: dict[int, int], shards: int, virtual_nodes: int = 128,
              slack: float = 0.25) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each ring position go: (position, from rank, to rank, shard, first slot).

    ``counts`` has at most one entry for each of the ring's positions. Ranks
    start at 0 and ``to rank`` is exclusive; slots number a shard's rows from 0.
    """
    ring = _ring(shards, virtual_nodes)
    room = capacities(sum(counts.values()), shards, slack)
    used, out = [0] * shards, []
    for position in sorted(counts):
        left, rank = counts[position], 0
        i = bisect.bisect_left(ring, (position, -1))
        while left:
            shard = ring[i % len(ring)][1]
            take = min(left, room[shard] - used[shard])
            if take > 0:
                out.append((position, rank, rank + take, shard, used[shard]))
                used[shard] += take
                rank, left = rank + take, left - take
            i += 1
    return out


def ring_position(key: Column) -> Column:
    """Position 0 to 65535 of a key; null keys are spread like an empty text."""
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit(""))), F.lit(POSITIONS)).cast("int")


def assign_shards(df: DataFrame, key: str, shards: int, virtual_nodes: int = 128, slack: float = 0.25,
                  order: list[str] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place in the shard, gapless from 0) to every row.

    ``order`` names columns that rank rows of one ring position; with the key
    they should tell rows apart, so that a rerun gives the same answer (equal
    rows may swap places). An empty table gives an empty result. Existing
    columns named shard or slot are replaced. With ``slack=0`` the shards' row
    counts differ by one at most; more slack moves fewer rows when a shard is added.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    counts = {r[0]: r[1] for r in df.groupBy(ring_position(F.col(key)).alias("p")).count().collect()}
    plan = spark.createDataFrame(plan_walk(counts, shards, virtual_nodes, slack),
                                 "_ring_p int, _ring_from long, _ring_to long, shard int, _ring_slot long")
    rank = F.row_number().over(Window.partitionBy("_ring_position").orderBy(
        F.col(key), *[F.col(c) for c in order or []])) - 1
    ranked = df.withColumn("_ring_position", ring_position(F.col(key))).withColumn("_ring_rank", rank)
    # at most one row for each position and shard it reaches
    joined = ranked.join(F.broadcast(plan), (F.col("_ring_position") == F.col("_ring_p"))
                         & (F.col("_ring_rank") >= F.col("_ring_from")) & (F.col("_ring_rank") < F.col("_ring_to")))
    return joined.select(*df.columns, "shard",
                         (F.col("_ring_slot") + F.col("_ring_rank") - F.col("_ring_from")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents into shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 16, null text: 16),
    text_crc32 (null text: 0), law ``rows``, shard, slot and grown_shard (null:
    a full ring also moves rows between old shards when one is added).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    small = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    out = assign_shards(small, "doc_id", shards, slack=0.0, order=["text_crc32", "size"])
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
