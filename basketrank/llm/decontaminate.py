"""Benchmark decontamination by pigeonhole edit matching.

An item may appear in a document with up to ``error_rate`` of its characters
inserted, deleted or changed. Cut into one piece more than that number of edits,
at least one piece must appear unchanged. All pieces are looked up at once with
an Aho-Corasick automaton, and each hit is checked with Myers' bit-parallel edit
distance. Texts are compared as lower-case words joined by single blanks, so
white space and punctuation do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketrank.llm.words import with_columns

_GAPS = re.compile(r"[\W_]+")
HIT = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.IntegerType()),
                    T.StructField("distance", T.IntegerType())])
BLOCK_CHARS = 16 << 20
EXACT_BELOW = 40  # a few edits would make such short items match other text


def plain(text: str | None) -> str:
    return _GAPS.sub(" ", (text or "").lower()).strip()


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of almost equal length, each with its offset."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of the pattern to any part of the text, and that part's end (the first such)."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(pattern):
        masks[ch] = masks.get(ch, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, score = full, 0, len(pattern)
    best = (score, 0)
    for j, ch in enumerate(text):
        eq = masks.get(ch, 0)
        diagonal = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if score < best[0]:
            best = (score, j + 1)
    return best


class Matcher:
    """Finds a block of benchmark items in texts; those under ``exact_below`` characters only as they are, in whole words."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, exact_below: int = EXACT_BELOW):
        self.items, by_piece = [], {}
        for item_id, text in items:
            errors = int(len(text) * error_rate) if len(text) >= exact_below else 0
            self.items.append((item_id, text, errors))
            for offset, piece in pieces(text, errors):
                by_piece.setdefault(piece, []).append((len(self.items) - 1, offset + len(piece) - 1))
        self.exact_below = exact_below
        self.automaton = ahocorasick.Automaton()
        for piece, places in by_piece.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Matches of whole items, one for each place in the text."""
        text, found, done, checked = plain(text), [], {}, set()
        for end, places in self.automaton.iter(text):
            for number, last in places:
                item_id, item, errors = self.items[number]
                start = end - last  # below 0 if the text lacks the item's first letters
                if (number, start) in checked or number in done and start <= done[number]:
                    continue  # checked with an earlier piece, or part of the last match
                checked.add((number, start))
                if len(item) < self.exact_below and f" {text} "[start:end + 3] != f" {item} ":
                    continue
                low = max(0, start - errors)
                distance, stop = best_match(item, text[low:start + len(item) + errors])
                if distance <= errors:
                    found.append({"item_id": item_id, "start": max(0, low + stop - len(item)), "distance": distance})
                    done[number] = start + len(item) // 2
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, so that any benchmark fits the tasks' memory."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        text = plain(text)
        if text:
            block.append((item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _matches(docs: DataFrame, items: list[tuple[int, str]], error_rate: float, column: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, error_rate))  # at most a block

    def compute():
        matcher = Matcher(*shared.value)
        return lambda texts: [pa.array([matcher.find(t) for t in texts.to_pylist()],
                                       pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()),
                                                           ("distance", pa.int32())])))]
    return with_columns(docs, "text", [T.StructField(column, T.ArrayType(HIT))], compute)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Every place where a document holds a benchmark item: doc_id, item_id, start, distance.

    ``start`` is the place in the lower-case words joined by blanks. Items with
    fewer than ``EXACT_BELOW`` such characters match only unchanged and in whole
    words; empty and null ones match nothing, nor do null texts. Repeated rows give repeated matches. A large benchmark is
    searched in blocks, with one pass over the documents for each.
    """
    out = None
    for block in _blocks(benchmark):
        hits = (_matches(docs.select("doc_id", "text"), block, error_rate, "hits")
                .selectExpr("doc_id", "inline(hits)"))
        out = hits if out is None else out.unionByName(hits)
    if out is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, distance int")
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they were."""
    for block in _blocks(benchmark):
        docs = _matches(docs, block, error_rate, "_benchmark_hits").filter("size(_benchmark_hits) = 0").drop(
            "_benchmark_hits")
    return docs
