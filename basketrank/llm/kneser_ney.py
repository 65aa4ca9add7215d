"""Text quality by the perplexity of a character n-gram model of trusted text.

The model is interpolated modified Kneser-Ney. Its n-gram counts, continuation
counts and discounts are Spark aggregations, and each order's probabilities are
joined from its counts, its contexts and the next lower order. A document is
rejected when its perplexity is above a quantile of the trusted documents of its
language. A second such model is fitted on documents labelled toxic. A document is
also rejected when any short passage of it is far likelier under that one than under
the trusted one, however good the rest is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketrank.llm.words import with_columns
from basketrank.session import stored, work_path

ORDER = 4  # an n-gram of 16-bit units fits a long
PASSAGE = 10  # characters compared under the two models: about a word
HELD_OUT = 8  # every such part of the trusted documents is left out of the models and sets the limit for passages
TRUSTED, TOXIC = 0, 1
_SLICE = 1 << 17
_COUNTED = 1 << 22  # n-grams that a task counts at a time


def grams(text: str):
    """Keys of all n-grams of the highest order, in slices; three marks stand before the text."""
    units = np.frombuffer(("\x02" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.uint64)
    for at in range(0, len(units) - ORDER + 1, _SLICE):
        u = units[at:at + _SLICE + ORDER - 1]
        n = len(u) - ORDER + 1
        yield u[:n] << np.uint64(48) | u[1:n + 1] << np.uint64(32) | u[2:n + 2] << np.uint64(16) | u[3:n + 3]


@dataclass
class _Table:
    """log10 values by sorted key; ``default`` for keys that are missing."""
    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], default)


@dataclass
class KneserNeyModel:
    """``grams[k]`` and ``backoff[k]`` belong to n-grams of k + 1 units."""
    grams: list[_Table] = field(default_factory=list)
    backoff: list[_Table] = field(default_factory=list)
    unseen: float = -4.8  # log10 of one in 2**16 units
    mean: float = -4.8

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each n-gram's last unit after the others."""
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        for k in range(len(self.grams) - 1, -1, -1):
            own = keys[left] & np.uint64(2 ** (16 * (k + 1)) - 1)
            found = self.grams[k].get(own, np.nan)
            missing = np.isnan(found)
            out[left[~missing]] += found[~missing]
            left = left[missing]
            out[left] += self.backoff[k].get(own[missing] >> np.uint64(16), 0.0)
        out[left] += self.unseen
        return out


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts of counts 1, 2 and more, from how many n-grams occur 1 to 4 times."""
    seen = {r[0]: r[1] for r in counts.filter("n <= 4").groupBy("n").count().collect()}
    n = [0.0] + [float(seen.get(i, 0)) for i in range(1, 5)]
    if not all(n[1:]):
        return [0.5, 1.0, 1.5]
    y = n[1] / (n[1] + 2 * n[2])
    return [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.05), i) for i in (1, 2, 3)]


def _collected(df: DataFrame) -> _Table:
    table = df.toArrow()
    keys = table.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return _Table(keys[order], table.column(1).to_numpy()[order])


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each ``model``: (model, key, n), stored once."""
    def counted(model, keys):
        keys, n = np.unique(np.concatenate(keys), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), model, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                                          names=["model", "key", "n"])

    def count(batches):
        held, size = {}, 0
        for model, text in (row for b in batches for row in zip(b.column(0), b.column(1))):
            for keys in grams(text.as_py() or ""):
                held.setdefault(model.as_py(), []).append(keys)
                size += len(keys)
                if size >= _COUNTED:
                    yield from (counted(*h) for h in held.items())
                    held, size = {}, 0
        yield from (counted(*h) for h in held.items())

    return stored(texts.select("model", "text").mapInArrow(count, "model int, key long, n long")
                  .groupBy("model", "key").agg(F.sum("n").alias("n")), "labelled_ngrams")


def fit_kneser_ney(texts: DataFrame) -> KneserNeyModel:
    """Fit on the column ``text``; the model's tables, a row for each different n-gram, come to the driver."""
    return _fitted(count_grams(texts.select(F.lit(0).alias("model"), "text")).select("key", "n"))


def _fitted(counts: DataFrame) -> KneserNeyModel:
    """The model that follows from how often each n-gram of the highest order occurs."""
    spark, tables = counts.sparkSession, [counts]
    for k in range(ORDER - 1, 0, -1):  # how many different units stand before each shorter n-gram
        tables.insert(0, tables[0].groupBy(F.col("key").bitwiseAND(F.lit(2 ** (16 * k) - 1)).alias("key"))
                      .agg(F.count("*").alias("n")))
    model, lower = KneserNeyModel(), None
    for k, counts in enumerate(tables):
        one, two, more = _discounts(counts)
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        counts = counts.withColumns({"context": F.shiftrightunsigned("key", 16), "discount": discount})
        contexts = counts.groupBy("context").agg(
            F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest"))
        shorter = F.lit(10.0 ** model.unseen) if lower is None else F.col("lower")
        joined = counts.join(contexts, "context")
        if lower is not None:
            joined = (joined.withColumn("suffix", F.col("key").bitwiseAND(F.lit(2 ** (16 * k) - 1)))
                      .join(lower.select(F.col("key").alias("suffix"), F.col("p").alias("lower")), "suffix"))
        path = work_path(spark, "ngram_probabilities")
        joined.select("key", "n", ((F.col("n") - F.col("discount")) / F.col("total") + F.col("rest") * shorter)
                      .alias("p")).write.parquet(path)
        lower = spark.read.parquet(path)
        model.grams.append(_collected(lower.select("key", F.log10("p"))))
        model.backoff.append(_collected(contexts.select("context", F.log10("rest"))))
    model.mean = lower.select(F.sum(F.col("n") * F.log10("p")) / F.sum("n")).first()[0] or model.unseen
    return model


def fit_labelled(docs: DataFrame, ids: DataFrame) -> KneserNeyModel:
    """The model of all documents with these ids."""
    return fit_kneser_ney(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids with quality 1 that are not toxic; held_out marks those that no model is fitted on."""
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(HELD_OUT)) == 0
    return labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id", held_out.alias("held_out")).distinct()


def fit_models(docs: DataFrame, labels: DataFrame) -> tuple[KneserNeyModel, KneserNeyModel]:
    """The models of trusted and of toxic documents.

    Texts are matched with their labels once for both. The labels grow with the
    documents, so they are dealt out by id instead of being sent to every task.
    """
    trusted = trusted_ids(labels).filter("not held_out").select("doc_id", F.lit(TRUSTED).alias("model"))
    toxic = labels.filter("toxic = 1").select("doc_id", F.lit(TOXIC).alias("model"))
    ids = trusted.unionByName(toxic).groupBy("doc_id").agg(F.collect_set("model").alias("models"))
    counts = count_grams(docs.select("doc_id", "text").join(ids.hint("shuffle_hash"), "doc_id")
                         .select(F.explode("models").alias("model"), "text"))
    return tuple(_fitted(counts.filter(F.col("model") == m).select("key", "n")) for m in (TRUSTED, TOXIC))


def text_scores(text: str | None, trusted: KneserNeyModel, toxic: KneserNeyModel, steady: int = 100) -> tuple[float | None, float | None]:
    """Perplexity under the trusted model, and how much likelier the most suspicious passage is under the toxic one (log10).

    The perplexity counts in ``steady`` characters of average trusted text, so that a
    few words cannot decide. Both are None for a null or empty text. Without a toxic
    model no passage is suspicious.
    """
    if not text:
        return None, None
    total, n, gains = steady * trusted.mean, steady, [np.zeros(1)]
    for keys in grams(text):
        plain = trusted.log_probability(keys)
        total += plain.sum()
        n += len(keys)
        if toxic.grams and len(toxic.grams[-1].keys):
            gains.append(toxic.log_probability(keys) - plain)
    run = np.cumsum(np.concatenate(gains))
    width = min(PASSAGE, len(run) - 1)
    worst = float((run[width:] - run[:len(run) - width]).max()) if width else 0.0
    return float(10 ** (-total / n)), worst


def add_scores(docs: DataFrame, models: tuple[KneserNeyModel, KneserNeyModel], perplexity: str = "perplexity", toxicity: str = "toxicity") -> DataFrame:
    """Add both scores of each whole text (:func:`text_scores`)."""
    shared = docs.sparkSession.sparkContext.broadcast(models)  # a row for each different n-gram

    def compute():
        def work(texts):
            scores = [text_scores(t.as_py(), *shared.value) for t in texts]
            return [pa.array([s[i] for s in scores], pa.float64()) for i in (0, 1)]
        return work

    return with_columns(docs, "text", [T.StructField(perplexity, T.DoubleType()), T.StructField(toxicity, T.DoubleType())], compute)


def thresholds(scored: DataFrame, labels: DataFrame, quantile: float, slack: float = 1.1, steady_docs: int = 100) -> Column:
    """Highest accepted perplexity by ``lang``, as a column expression.

    It is ``slack`` times a quantile of all trusted documents of the language,
    so that documents as good as the trusted ones stay. The quantile of all
    languages counts in as that of ``steady_docs`` further documents, so it leads
    where a language has few of its own and for null languages. Without any trusted
    document everything is accepted.
    """
    trusted = scored.select("doc_id", "lang", "perplexity").join(trusted_ids(labels), "doc_id", "left_semi")
    rows = trusted.rollup("lang").agg(F.percentile_approx("perplexity", quantile, 10000).alias("limit"), F.count("perplexity").alias("n"),
                                      F.grouping("lang").alias("all")).collect()  # a row for each language
    overall = next((r["limit"] for r in rows if r["all"] and r["limit"] is not None), float("inf"))
    out = F.lit(overall * slack)
    for r in rows:
        if not r["all"] and r["lang"] is not None and r["limit"] is not None:
            mixed = (r["n"] * r["limit"] + steady_docs * overall) / (r["n"] + steady_docs)
            out = F.when(F.col("lang") == r["lang"], mixed * slack).otherwise(out)
    return out


def toxic_limit(scored: DataFrame, labels: DataFrame, quantile: float, slack: float = 1.3) -> float:
    """Highest accepted toxicity: ``slack`` times a quantile of the trusted documents that no model was fitted on."""
    held_out = scored.select("doc_id", "toxicity").join(trusted_ids(labels).filter("held_out"), "doc_id", "left_semi")
    limit = held_out.agg(F.percentile_approx("toxicity", quantile, 10000)).first()[0]
    return float("inf") if limit is None else max(limit, 1.0) * slack


def classify_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995) -> DataFrame:
    """doc_id, lang, perplexity, toxicity, threshold and keep for every row of ``docs``.

    Null and empty texts have no scores and are not kept. Repeated rows have equal results.
    """
    return _classified(docs, labels, quantile, "perplexity", "toxicity", ["doc_id", "lang"])


def keep_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995) -> DataFrame:
    """The documents that :func:`classify_quality` keeps, with their columns as they were."""
    return _classified(docs, labels, quantile, "_perplexity", "_toxicity", docs.columns).filter("_keep").select(docs.columns)


def _classified(docs: DataFrame, labels: DataFrame, quantile: float, perplexity: str, toxicity: str, kept: list[str]) -> DataFrame:
    """Columns of the documents, stored once with their scores, and what follows from these."""
    path = work_path(docs.sparkSession, "text_quality")
    needed = [*dict.fromkeys([*kept, "doc_id", "lang"])]
    scored = add_scores(docs.select(*dict.fromkeys([*needed, "text"])), fit_models(docs, labels), perplexity, toxicity)
    scored.select(*needed, perplexity, toxicity).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    scored = stored.select("doc_id", "lang", F.col(perplexity).alias("perplexity"), F.col(toxicity).alias("toxicity"))
    good = (F.col(perplexity) <= F.col("threshold")) & (F.col(toxicity) <= toxic_limit(scored, labels, quantile))
    keep = "keep" if perplexity == "perplexity" else "_keep"
    return stored.withColumn("threshold", thresholds(scored, labels, quantile)).withColumn(keep, F.coalesce(good, F.lit(False)))
