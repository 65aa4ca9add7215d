"""Whitening of embeddings by principal components that are exact to double precision.

The covariance is added up in whole numbers over the cluster, so it does not depend
on how rows are spread. Its eigenvectors are first computed in single precision and
then refined by matrix products in extended precision (Ogita and Aishima), which
converges quadratically. Eigenvalues that lie too close together for that are
solved again among themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.session import work_path

ROWS = 1000  # vectors multiplied at a time
FINE = np.longdouble


def whole_numbers(vector: Column | str, scale: float) -> Column:
    """The vector's entries times ``scale``, rounded down to whole numbers; null if it or an entry is null or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    v = v.cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(v, lambda c: F.floor(c * F.lit(scale))))


def refine_eigenvectors(a: np.ndarray, x: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the symmetric matrix ``a``, refined from the approximate vectors ``x``.

    Works in the precision of ``a``. Each round corrects ``x`` by ``x @ e``, where e
    follows from how far x'x is from the identity and x'ax from a diagonal matrix.
    """
    a = a.astype(FINE)
    x = x.astype(FINE)
    size = len(a)
    norm = np.abs(a).sum(1).max() if size else FINE(0)
    last = np.inf
    for _ in range(rounds):
        r = np.eye(size, dtype=FINE) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2  # rounding must not turn pairs with close eigenvalues apart
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        close = 2 * (np.sqrt((off * off).sum()) + norm * np.sqrt((r * r).sum()))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        turn = (s + (values[None, :] + values[:, None]) / 2 * r) / np.where(apart, gap, 1)
        e = r / 2 + np.where(apart, turn, 0)
        x = x + x @ e
        clusters = _clusters(values, close)
        for group in clusters:
            x = _solve_cluster(a, x, group)
        change = float(np.abs(e).max(initial=0))
        if not clusters and (change < 4 * np.finfo(FINE).eps or change > last / 2):  # rounding is all that is left
            break
        last = np.inf if clusters else change
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Groups of two or more eigenvalues with neighbours no further than ``close`` apart."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > close) + 1
    return [g for g in np.split(order, cuts) if len(g) > 1]


def _solve_cluster(a: np.ndarray, x: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Turn the vectors of a cluster within their own space, so that its eigenvalues come apart.

    The cluster's mean is taken off first: what remains is small and keeps its digits
    in the ordinary solver.
    """
    part = _unit(x[:, group])
    small = part.T @ a @ part
    small = small - np.trace(small) / len(group) * np.eye(len(group), dtype=FINE)
    scale = np.abs(small).max()
    if scale > 0:
        part = part @ _unit(np.linalg.eigh((small / scale).astype(float))[1])
    x = x.copy()
    x[:, group] = part
    return x


def _unit(x: np.ndarray) -> np.ndarray:
    """Columns that are nearly orthonormal, made so to extended precision."""
    x = x.astype(FINE)
    for _ in range(3):
        x = x @ (3 * np.eye(x.shape[1], dtype=FINE) - x.T @ x) / 2
    return x


@dataclass
class Whitening:
    """Components of a set of whole-number vectors.

    ``n`` (vectors) and ``sums`` (for each dimension) are exact. ``values`` are the
    falling variances, ``vectors`` has a unit column for each, ``trace`` is the sum of
    all variances. ``identity_error`` is the largest entry by which the covariance of
    the whitened vectors differs from the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of the rows on the components, each with variance one."""
        mean = np.array([float(Fraction(s, self.n)) for s in self.sums])
        return (x - mean) @ (self.vectors / np.sqrt(self.values)).astype(float)

    def deviation(self, x: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n x - sums)^2 for each row, exact."""
        squares = _product(x[:, None, :], x[:, :, None]).ravel().tolist()
        total = sum(s * s for s in self.sums)
        return [self.n * (self.n * q - 2 * p) + total for q, p in zip(squares, _product(x, self.sums).tolist())]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product of whole numbers; in doubles if these hold every sum, else in Python's integers."""
    largest = float(abs(a).max(initial=0)) * float(abs(b).max(initial=0)) * a.shape[-1]
    if largest < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a.astype(object) @ b.astype(object)


def _matrices(batches, size: int):
    """The vectors of Arrow batches as small matrices; shorter vectors end in zeros."""
    for b in batches:
        for at in range(0, b.num_rows, ROWS):
            part = b.slice(at, ROWS)
            x = part.column(part.num_columns - 1)
            n = np.diff(x.offsets.to_numpy())
            out = np.zeros((len(n), size), np.int64)
            out[np.arange(size) < n[:, None]] = x.flatten().to_numpy()
            yield part, out


def _add_up(vectors: DataFrame, size: int, centre: np.ndarray, products: bool) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and, if asked for, summed products of all vectors after ``centre`` is taken off. Exact."""
    def run(batches):
        n, sums, matrix = 0, np.zeros(size, object), np.zeros((size, size), object)
        for _, x in _matrices(batches, size):
            y = x - centre
            n, sums = n + len(y), sums + y.sum(0)
            if products:
                matrix = matrix + _product(y.T, y)
        values = [n, *sums, *(matrix.ravel() if products else ())]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(map(Decimal, values), pa.decimal128(38))], names=["i", "v"])

    added = vectors.mapInArrow(run, "i int, v decimal(38,0)").groupBy("i").agg(F.sum("v")).orderBy("i").collect()
    values = np.array([int(r[1]) for r in added], object)
    return values[0], values[1:size + 1], values[size + 1:].reshape(-1, size)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Learn the first components of the distinct vectors in ``column`` (arrays of long, shorter ones end in zeros).

    Null vectors are left out; without any vector the result is None. Components
    without variance are left out, so there can be fewer than asked for, or none.
    Sums come first; then the vectors are centred at the whole numbers nearest to
    their mean and multiplied. The driver gets and solves one matrix of the size of a
    vector squared. Entries have to be below 10^15, or the sums overflow with an error.
    """
    spark = vectors.sparkSession
    path = work_path(spark, "distinct_vectors")
    vectors.select(F.col(column).alias("x")).filter("x is not null").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    size = distinct.agg(F.max(F.size("x"))).first()[0]
    if size is None:
        return None
    n, sums, _ = _add_up(distinct, size, np.zeros(size, np.int64), False)
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    _, off, products = _add_up(distinct, size, centre, True)
    covariance = (n * products - np.outer(off, off)).astype(FINE) / FINE(n) ** 2
    start = np.linalg.eigh(covariance.astype(np.float32))[1]
    values, found = refine_eigenvectors(covariance, start)
    trace = float(np.trace(covariance))
    k = min(components, int((values > trace * 1e-15).sum()))
    model = Whitening(n, sums, values[:k], found[:, :k], trace)
    names = [f"c{i}" for i in range(k)]
    if k:
        white = whiten(distinct, "x", model).select(*[F.col("whitened")[i].alias(c) for i, c in enumerate(names)])
        errors = [F.abs(F.covar_pop(a, b) - float(a == b)) for i, a in enumerate(names) for b in names[i:]]
        model.identity_error = max(white.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)]).first())
    return model


def whiten(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add whitened (array of double, one entry per component) and deviation (decimal) to rows with whole-number vectors.

    The deviation is the summed square of n times the vector less the sums, a whole
    number. Existing columns of these names are replaced; rows with a null vector are
    left out; repeated rows get equal results.
    """
    kept = [c for c in df.columns if c.lower() not in ("whitened", "deviation", column.lower())]
    rows = df.filter(F.col(column).isNotNull()).select(*kept, column)
    schema = rows.limit(0).withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(0).cast("decimal(38,0)")}).schema
    size, sent = len(model.sums), df.sparkSession.sparkContext.broadcast(model)  # as large as a few vectors

    def run(batches):
        own = sent.value
        for part, x in _matrices(batches, size):
            white = own.whiten(x)
            offsets = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(white.ravel())),
                 pa.array(map(Decimal, own.deviation(x)), pa.decimal128(38))], names=schema.names)

    return rows.mapInArrow(run, schema)
