"""Packing of tokenised documents into sequences of one length with minimum bin slack.

A document's whole sequences are cut off first; what remains is its rest. One
sequence after the other is filled, starting with the longest rest left, by the
subset of the other lengths whose sum comes closest to the room. A filling is
repeated as often as there are rests of its lengths. Each task packs its own
documents, in blocks, so that no ids are shuffled; only the numbers of sequences
are added up over the tasks.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketrank.llm.words import WordHasher
from basketrank.session import work_path

TABLE_WORDS = 1_000_000
BLOCK_IDS = 3_000_000
DIVIDER = "~"


class WordIds:
    """Token ids of texts through a table of distinct words, for tokenizers that never join words.

    Fits tokenizers that lower-case, drop white space and split at it, so that a
    text's ids are those of its words. The table is emptied at ``words`` entries,
    which changes no result.
    """

    def __init__(self, tokenizer_file: str, words: int = TABLE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's own core only
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        probe = "Ab's c1\t É'll\n.,x"
        if self._ids([probe])[0] != sum(self._ids(probe.lower().split()), []):
            raise ValueError("this tokenizer's ids depend on white space or case")
        (self.divider,) = self._ids([DIVIDER])[0]
        self.words, self.hasher = words, WordHasher()
        self._clear()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, first id of each word, ids per word), encoded many words at a time with a divider between them."""
        alone = np.fromiter((DIVIDER in w for w in words), bool, len(words))
        joined = [w for w, a in zip(words, alone) if not a]
        found = self._ids([f" {DIVIDER} ".join(joined[i:i + 100]) for i in range(0, len(joined), 100)] + [w for w in words if DIVIDER in w])
        texts = -(-len(joined) // 100)
        ids = np.fromiter(chain.from_iterable(chain(f, (self.divider,)) for f in found[:texts]), np.int32)
        ends = np.flatnonzero(ids == self.divider)
        sizes = np.zeros(len(words), np.int64)
        sizes[~alone] = np.diff(ends, prepend=-1) - 1
        sizes[alone] = [len(f) for f in found[texts:]]
        order = np.argsort(alone, kind="stable")  # words with the divider come last
        all_ids = np.concatenate([ids[ids != self.divider], np.fromiter(chain.from_iterable(found[texts:]), np.int32)])
        start = np.empty(len(words), np.int64)
        start[order] = np.cumsum(sizes[order]) - sizes[order]
        return all_ids, start, sizes

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes, with where their ids lie
        self.start = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the words in the table, which first takes in the new ones."""
        words, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, words)
        fresh = np.append(self.known, np.uint64(0))[at] != words
        fresh |= at == len(self.known)
        if fresh.any():
            if len(self.known) + fresh.sum() > self.words:
                self._clear()
                fresh[:] = True
            ids, start, size = self._word_ids([self._word(i).decode() for i in first[fresh]])
            into = np.searchsorted(self.known, words[fresh])
            self.start, self.size = np.insert(self.start, into, start + len(self.ids)), np.insert(self.size, into, size)
            self.known, self.ids = np.insert(self.known, into, words[fresh]), np.concatenate([self.ids, ids])
            at = np.searchsorted(self.known, words)
        return at[inverse]

    def _tell_marks_apart(self, hashes: np.ndarray) -> None:
        """Words with ``<|`` may be special tokens, whose case counts: hash their bytes as they are."""
        data, starts, _ = self.hasher.spans
        marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        for i in np.unique(np.searchsorted(starts, marks, "right") - 1) if len(hashes) else ():
            hashes[i] = int.from_bytes(hashlib.blake2b(self._word(i), digest_size=8).digest())

    def _word(self, i: int) -> bytes:
        data, starts, ends = self.hasher.spans
        return data[starts[i]:ends[i] + 1].tobytes()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids of all texts in a row, ids per text) for slices of the texts."""
        for _, hashes, per_text in self.hasher.slices(texts):
            self._tell_marks_apart(hashes)
            at = self._find(hashes)
            size = self.size[at]
            ends = np.cumsum(size)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[at] - (ends - size), size)
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])]
            yield self.ids[places], np.diff(bounds)


    def lists(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text and ``end_id`` behind them."""
        parts = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text + 1)]), pa.int32()),
                                          pa.array(np.insert(ids, np.cumsum(per_text), end_id).astype(np.int32)))
                 for ids, per_text in self.encode(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)  # later tasks of the same worker go on with its table


def fullest(room: int, counts: np.ndarray) -> dict[int, int]:
    """{length: how often} with the largest sum up to ``room``, each length at most ``counts`` times.

    Bit s of a set says that sum s can be reached. Long lengths come first, and the
    search ends as soon as the room can be filled.
    """
    steps, reached = [], 1
    for length in (np.flatnonzero(counts[:room + 1])[::-1]).tolist():
        if reached >> room & 1:
            break
        left, block = min(int(counts[length]), room // length), 1
        while left:
            take = min(block, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & (2 << room) - 1
            left, block = left - take, 2 * block
    at, used = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            used[length] = used.get(length, 0) + take
    return used


def fill_sequences(rests: list[int], capacity: int, last: bool) -> tuple[np.ndarray, list[tuple[int, int]], int]:
    """Place rests of the given lengths, each shorter than ``capacity``.

    Returns the pieces as rows (rest, skip, size, sequence, offset): ids of the rest
    from ``skip`` on, ``size`` of them. Where no subset fills a sequence, one more
    rest is cut to fill it, and its other part is packed later. Fewer than
    ``capacity`` ids remain at the end: those of the second result, (rest, skip),
    or with ``last`` they fill a few sequences of a power of two each. The third
    result is the number of sequences.
    """
    stock: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i, n in enumerate(rests):
        stock[n].append((i, 0))
    stock.pop(0, None)
    left = np.zeros(capacity + 1, np.int64)
    for n, parts in stock.items():
        left[n] = len(parts)
    total, sequence = sum(rests), 0
    placed = [np.zeros((0, 5), np.int64)]

    def place(taken: int, size: int, number: int, each: int, offset: int) -> list[tuple[int, int]]:
        """Put ``size`` ids of ``number`` parts of length ``taken`` into sequences, ``each`` in one."""
        parts = stock[taken][-number:]
        del stock[taken][-number:]
        left[taken] -= number
        at = np.arange(number)
        placed.append(np.column_stack([np.array(parts), np.full(number, size), sequence + at // each, offset + at % each * size]))
        return parts

    while total >= capacity or last and total:
        room = capacity if total >= capacity else 1 << total.bit_length() - 1
        longest = int(np.flatnonzero(left[:room + 1])[-1]) if left[:room + 1].any() else 0
        used = {}
        if longest:
            left[longest] -= 1
            used = fullest(room - longest, left)
            left[longest] += 1
            used[longest] = used.get(longest, 0) + 1
        gap = room - sum(n * k for n, k in used.items())
        times = min((int(left[n]) // k for n, k in used.items()), default=1)
        if gap:
            for n, k in used.items():
                left[n] -= k
            cut = int(np.flatnonzero(left)[-1])  # longer than the gap, or it would have been used
            for n, k in used.items():
                left[n] += k
            times = min(times, int(left[cut]) // (used.get(cut, 0) + 1))
        times = min(times, total // room)
        offset = 0
        for size, k in used.items():
            place(size, size, k * times, k, offset)
            offset += size * k
        if gap:
            rest = [(i, skip + gap) for i, skip in place(cut, gap, times, 1, offset)]
            stock[cut - gap] += rest
            left[cut - gap] += times
        total -= room * times
        sequence += times
    return np.concatenate(placed), [part for parts in stock.values() for part in parts], sequence


def _gather(lists: pa.ListArray, row: np.ndarray, skip: np.ndarray, size: np.ndarray) -> pa.ListArray:
    """Parts of lists: ``size`` values from ``skip`` on of the list in each ``row``."""
    ends = np.cumsum(size)
    first = lists.offsets.to_numpy()[row] + skip
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), lists.values.take(pa.array(at)))


def _pack_block(block: pa.Table, capacity: int, last: bool, sequence: int) -> tuple[pa.Table, pa.Table, int]:
    """Pack rows of (..., start, ids): the pieces, the rows left for the next block and the next sequence's number."""
    block = block.combine_chunks()
    ids = block["ids"].chunk(0) if block.num_rows else pa.array([], pa.list_(pa.int32()))
    n = np.diff(ids.offsets.to_numpy())
    whole = n // capacity
    row = np.repeat(np.arange(len(n)), whole)
    at = np.arange(len(row)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = np.column_stack([row, at * capacity, np.full(len(row), capacity), sequence + np.arange(len(row)), np.zeros(len(row), int)])
    filled, left, sequences = fill_sequences((n % capacity).tolist(), capacity, last)
    done = whole * capacity
    filled[:, 1] += done[filled[:, 0]]
    filled[:, 3] += sequence + len(row)
    pieces = np.concatenate([pieces, filled])
    over = np.array(left, np.int64).reshape(-1, 2)
    over[:, 1] += done[over[:, 0]]
    own = block.drop_columns("ids")

    def parts(row, skip, size):
        out = own.take(pa.array(row))
        start = pa.array(out["start"].to_numpy() + skip)
        return out.set_column(out.schema.get_field_index("start"), "start", start).append_column("ids", _gather(ids, row, skip, size))

    out = parts(*pieces[:, :3].T)
    for name, values in zip(("length", "sequence", "offset"), pieces[:, 2:].T):
        out = out.append_column(name, pa.array(values))
    return out, parts(over[:, 0], over[:, 1], n[over[:, 0]] - over[:, 1]), sequence + len(row) + sequences


def _crc32(ids: pa.ListArray) -> pa.Array:
    """CRC-32 of each list as little-endian unsigned 32-bit integers."""
    data, ends = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), (4 * ids.offsets.to_numpy()).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def pack_sequences(df: DataFrame, capacity: int, ids_col: str = "ids", with_ids: bool = True) -> DataFrame:
    """Cut the ids of all rows into pieces and place them in sequences: one row per piece.

    Keeps the other columns and adds start (ids of the row before the piece), length,
    row_length (all ids of the row), ids_crc32 (of the piece's ids as little-endian
    unsigned 32-bit integers), task, sequence, offset and, ``with_ids``, the ids;
    existing columns of these names are replaced. A sequence is known by task and
    sequence; :func:`number_sequences` gives it a number of its own.

    Each id lies in exactly one piece, and sequences have no gaps. All hold
    ``capacity`` ids, but for a few last ones of each task that hold a power of two.
    Rows with null or empty ids have no piece; equal rows are packed each on its own;
    an empty table has no pieces.
    """
    return _pack(df.withColumn(ids_col, F.coalesce(ids_col, F.array().cast("array<int>"))), capacity, ids_col, lambda: lambda ids: ids, with_ids)


def pack_texts(df: DataFrame, tokenizer_file: str, end_id: int, capacity: int, text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, close each with ``end_id`` and pack the ids as :func:`pack_sequences` does.

    Both happen in one pass, so ids only leave a task if they are asked for. The text
    is dropped. Null and empty texts have only the end id. ``tokenizer_file`` must be
    readable on every executor.
    """
    def prepare():
        words = _word_ids(tokenizer_file)
        return lambda texts: words.lists(texts, end_id)

    return _pack(df, capacity, text_col, prepare, with_ids)


def _pack(df: DataFrame, capacity: int, source: str, prepare, with_ids: bool) -> DataFrame:
    new = ("start", "length", "row_length", "ids_crc32", "task", "sequence", "offset")
    kept = [c for c in df.columns if c.lower() not in (*new, "ids", source.lower())]
    rows = df.select(*kept, source)
    schema = T.StructType([*rows.schema[:-1], *(T.StructField(c, T.LongType()) for c in new)])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def run(batches):
        to_ids = prepare()
        task, sequence, held, size = TaskContext.get().partitionId(), 0, [], 0

        def pack(last):
            nonlocal held, size, sequence
            out, left, sequence = _pack_block(pa.concat_tables(held), capacity, last, sequence)
            held, size = [left], 0
            out = out.append_column("task", pa.array(np.full(out.num_rows, task)))
            if out.num_rows:
                out = out.append_column("ids_crc32", _crc32(out["ids"].combine_chunks()))
                yield from out.select(schema.names).combine_chunks().to_batches(max_chunksize=10_000)

        for b in batches:
            ids = to_ids(b.column(b.num_columns - 1))
            n = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            held.append(pa.table([*b.columns[:-1], pa.array(np.zeros(len(n), np.int64)), pa.array(n), ids], names=[*kept, "start", "row_length", "ids"]))
            size += int(n.sum())
            if size >= BLOCK_IDS:
                yield from pack(False)
        if held:
            yield from pack(True)

    return rows.mapInArrow(run, schema)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Replace task and sequence by sequence_id, from 0 without gaps over all tasks.

    The pieces are written once. Select the columns that are needed before.
    """
    spark = pieces.sparkSession
    path = work_path(spark, "sequence_pieces")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    tasks = pieces.groupBy("task").agg((F.max("sequence") + 1).alias("n"))  # one row per task
    before = F.sum("n").over(Window.orderBy("task")) - F.col("n")
    return pieces.join(F.broadcast(tasks.select("task", before.alias("before"))), "task").select(
        *[c for c in pieces.columns if c not in ("task", "sequence", "sequence_id", "offset")],
        (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset")
