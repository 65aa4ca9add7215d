"""SentencePiece encoding through a table of distinct marked words.

The model's pieces never hold a word's end followed by a white-space marker, so
merges cannot cross from one marked word (blanks, then letters) to the next.
Each task therefore segments every distinct marked word once, keeps its ids in a
table and joins them back by position. The result equals the library's encoding
of the whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketrank.llm.words import with_columns

MARK = "▁"  # stands for a blank inside pieces
_MARKED_WORD = re.compile(" *[^ ]+| +")
TABLE_ENTRIES = 400_000


class PieceTable:
    """Ids of marked words, filled as words come up.

    The table is emptied when it reaches ``entries`` words, which costs time
    but changes no result.
    """

    def __init__(self, model_file: str, entries: int = TABLE_ENTRIES):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.entries = entries
        self.ids: dict[str, bytes] = {}  # ids as 32-bit integers
        crossing = [p for p in map(self.model.id_to_piece, range(self.model.get_piece_size()))
                    if re.search(f"[^{MARK}]{MARK}", p)]
        if crossing or self.model.encode("a  b ", out_type=str)[0][0] != MARK \
                or self.model.decode(self.model.encode(" a  b ")) != " a  b ":
            raise ValueError("this model's pieces cross words or it changes white space")
        self.blank = self.model.piece_to_id(MARK)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        words = _MARKED_WORD.findall(" " + text.replace(MARK, " "))
        table = self.ids
        new = set(words).difference(table)
        if len(table) + len(new) > self.entries:
            table.clear()
            new = set(words)
        # the library puts one marker in front of each string, so one blank is taken off
        for w, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)):
            table[w] = np.array(ids if w != " " else [self.blank], np.int32).tobytes()
        return np.frombuffer(b"".join(map(table.__getitem__, words)), np.int32)


def encode_texts(df: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the piece ids of every whole text; null and empty texts have an empty list.

    ``model_file`` must be readable on every executor. No begin or end ids are added.
    """
    def compute():
        table = PieceTable(model_file)

        def work(texts):
            rows = [table.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0] + [len(r) for r in rows]).astype(np.int32)
            values = np.concatenate([*rows, np.zeros(0, np.int32)])
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]
        return work

    return with_columns(df, text_col, [T.StructField(ids_col, T.ArrayType(T.IntegerType()))], compute)


def decode_ids(df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that a list of ids stands for; a null list gives an empty text."""
    def compute():
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        return lambda ids: [pa.array((model.decode(x.as_py() or []) or "" for x in ids), pa.string())]

    return with_columns(df, ids_col, [T.StructField(text_col, T.StringType())], compute)
