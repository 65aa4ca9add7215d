"""Words of Arrow text batches as 64-bit hashes, computed with NumPy over whole batches.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased and nothing else is changed. The
hash depends on the word's bytes only, so it is equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    p = np.full(n, factor, np.uint64)
    p[:1] = 1
    return np.cumprod(p)


class WordHasher:
    """Hashes the words of texts slice by slice; keeps the power tables between calls.

    ``spans`` has the bytes of the last slice and the first and last byte of each of its words.
    """

    def __init__(self):
        self.spans = (np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self._up = self._down = np.ones(0, np.uint64)

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, hashes of all words, words per row) for slices of whole texts.

        Null texts have no words. A slice holds about ``SLICE_BYTES`` bytes, or one longer text.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
            end = min(end, len(texts))
            bounds = offsets[row:end + 1] - offsets[row]
            yield row, *self._hash(data[offsets[row]:offsets[end]], bounds)
            row = end

    def _hash(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if n == 0:
            return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
        if len(self._up) < n + 1:
            self._up, self._down = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
        inside = ~_WHITE[data]
        cut = np.zeros(n + 1, bool)  # a new text begins here
        cut[bounds] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:n]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | cut[1:n]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        self.spans = data, starts, ends
        sums = np.cumsum(_BYTE_VALUE[data] * self._up[:n])
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        hashes = mix((sums[ends] - before) * self._down[starts])
        return hashes, np.diff(np.searchsorted(starts, bounds))


def with_columns(df: DataFrame, text_col: str, new: list[T.StructField], compute) -> DataFrame:
    """Append columns that ``compute()`` makes from batches of one text column.

    ``compute`` is called once per task and returns a function from an Arrow
    text array to the new Arrow arrays. All other columns pass through
    unchanged; an existing column with the name of a new one is replaced.
    """
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    kept_at = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in names]
    at = next(i for i, f in enumerate(df.schema.fields) if f.name.lower() == text_col.lower())
    schema = T.StructType(kept + new)

    def run(batches):
        work = compute()
        for b in batches:
            made = work(b.column(at))
            yield pa.RecordBatch.from_arrays([b.column(i) for i in kept_at] + made, names=schema.names)

    return df.mapInArrow(run, schema)
