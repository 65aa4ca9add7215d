"""Scoring with a logistic ranker that was trained elsewhere and saved as a table.

The saved table has one row per feature, in the model's order: ``place``,
``feature``, ``mean``, ``deviation``, ``weight`` and the model's ``intercept``.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_COLUMNS = "place int, feature string, mean double, deviation double, weight double, intercept double"


def save_ranker(spark: SparkSession, path: str, features: list[str], means: list[float], deviations: list[float],
                weights: list[float], intercept: float) -> None:
    rows = [(i, *values, intercept) for i, values in enumerate(zip(features, means, deviations, weights, strict=True))]
    spark.createDataFrame(rows, MODEL_COLUMNS).coalesce(1).write.json(path)


def score_rows(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the model's ``score``; a missing feature counts as 0 before scaling."""
    model = rows.sparkSession.read.schema(MODEL_COLUMNS).json(path).orderBy("place").collect()  # a row per feature
    missing = [m.feature for m in model if m.feature not in rows.columns]
    terms = []
    for m in model:
        value = F.lit(0.0) if m.feature in missing else F.coalesce(F.col(m.feature).cast("double"), F.lit(0.0))
        scaled = (value - m.mean) / (m.deviation + 1e-8)
        finite = F.abs(scaled) < float("inf")  # NaN is greater than every number here
        terms.append(m.weight * F.when(finite, scaled).otherwise(0.0))
    return rows.withColumn("score", 1 / (1 + F.exp(-reduce(add, terms, F.lit(model[0].intercept)))))
