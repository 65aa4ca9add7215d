"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character pairs and triples, hashed to a fixed
number of buckets. Document frequencies come from every labelled document; the
weights are fitted on a bounded sample of them with the follow-the-regularised-
leader rule and elastic-net penalties, and a temperature fitted on a part kept
aside turns the outputs into probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketrank.llm.words import with_columns

BUCKET_BITS = 14
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_SLICE = 1 << 18


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed character pairs and triples of a lower-case text."""
    out = np.zeros(1 << BUCKET_BITS, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    shift = np.uint32(32 - BUCKET_BITS)
    for at in range(0, len(codes), _SLICE):  # slices share two characters, so no n-gram is lost
        c = codes[max(0, at - 2):at + _SLICE]
        pairs = c[:-1] * np.uint32(2654435761) + c[1:] * np.uint32(2246822519)
        triples = pairs[:-1] * np.uint32(3266489917) + c[2:] * np.uint32(668265263)
        out += np.bincount(triples >> shift, minlength=len(out))
        out += np.bincount(pairs[1 if at else 0:] >> shift, minlength=len(out))
    return out


@dataclass
class LanguageModel:
    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray  # labels x buckets
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets in use and their TF-IDF weights, of length 1."""
        at = np.flatnonzero(counts)
        x = np.log1p(counts[at]) * self.idf[at]
        return at, x / (np.sqrt(x @ x) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; a text without letters has no language."""
        if not text or not self.labels or not _LETTER.search(text):
            return UNKNOWN, 0.0
        at, x = self.vector(ngram_counts(text))
        p = softmax(self.weights[:, at] @ x / self.temperature)
        best = int(np.argmax(p))
        return self.labels[best], float(p[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], labels: int, buckets: int, epochs: int = 4,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights (labels x buckets) after passes over sparse rows (buckets, values, label)."""
    z, n = np.zeros((labels, buckets)), np.zeros((labels, buckets))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            zi, ni = z[:, at], n[:, at]
            w = weights(zi, ni)
            error = softmax(w @ x)
            error[label] -= 1
            g = error[:, None] * x
            z[:, at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[:, at] = ni + g * g
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    grid = np.geomspace(0.02, 10, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    def count(batches):
        seen = np.zeros(1 << BUCKET_BITS, np.int64)
        for b in batches:
            for t in b.column(0).to_pylist():
                seen += ngram_counts(t or "") > 0
        yield pa.RecordBatch.from_arrays([pa.array([seen.tolist()], pa.list_(pa.int64()))], names=["seen"])

    sums = (texts.select("text").mapInArrow(count, "seen array<long>").select(F.posexplode("seen"))
            .filter("col > 0").groupBy("pos").agg(F.sum("col")).collect())  # a row for each bucket at most
    out = np.zeros(1 << BUCKET_BITS)
    for at, n in sums:
        out[at] = n
    return out


def fit_language_model(labelled: DataFrame, sample_docs: int = 4000) -> LanguageModel:
    """Fit on ``labelled`` (text, lang). Rows without a text or a language are ignored.

    Languages share about ``sample_docs`` documents evenly, drawn by a hash of
    the text; the whole texts of those are used. Without any labelled row the
    model answers ``und`` to everything.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    labels = sorted(sizes)
    if not labels:
        return LanguageModel([], np.zeros(1 << BUCKET_BITS), np.zeros((0, 1 << BUCKET_BITS)))
    idf = np.log((1 + sum(sizes.values())) / (1 + _document_frequencies(labelled))) + 0.1
    model = LanguageModel(labels, idf, np.zeros((len(labels), len(idf))))
    share = F.create_map(*[F.lit(v) for k in labels for v in (k, sample_docs / len(labels) / sizes[k])])
    drawn = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def features(batches):
        for b in batches:
            rows = [model.vector(ngram_counts(t)) for t in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0].astype(np.uint16).tobytes() for r in rows], pa.binary()),
                 pa.array([r[1].astype(np.float32).tobytes() for r in rows], pa.binary()), b.column(1)],
                names=["at", "x", "lang"])

    rows = sorted((bytes(r[0]), bytes(r[1]), r[2])
                  for r in drawn.mapInArrow(features, "at binary, x binary, lang string").toLocalIterator())
    rows = [(np.frombuffer(a, np.uint16).astype(np.int64), np.frombuffer(x, np.float32).astype(float), labels.index(k))
            for a, x, k in rows]
    kept = rows[::5] if len(rows) >= 50 else []
    model.weights = fit_ftrl([r for i, r in enumerate(rows) if not kept or i % 5], len(labels), len(idf))
    if kept:
        model.temperature = fit_temperature(np.array([model.weights[:, a] @ x for a, x, _ in kept]),
                                            np.array([k for _, _, k in kept]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, lang_col: str = "lang_pred",
                       score_col: str = "score") -> DataFrame:
    """Add each whole text's language and its probability; ``und`` and 0 where there is no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x buckets numbers

    def compute():
        model = shared.value

        def work(texts):
            found = [model.predict(t) for t in texts.to_pylist()]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return work

    return with_columns(docs, "text", [T.StructField(lang_col, T.StringType()),
                                       T.StructField(score_col, T.DoubleType())], compute)
