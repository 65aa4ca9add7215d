"""Experiment design, analysis and rollout jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.operators import experiments as ab
from basketrank.operators import release
from basketrank.sources.tables import Tables


def assign_arms(spark: SparkSession, root: str) -> DataFrame:
    return ab.assign_arms(Tables(spark, root).diners)


def sample_sizes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ab.sample_sizes(t.food_orders, t.rail_impressions)


def ab_lift(spark: SparkSession, root: str) -> DataFrame:
    return ab.ab_lift(Tables(spark, root).experiment_outcomes)


def proportion_test(spark: SparkSession, root: str) -> DataFrame:
    return ab.proportion_test(Tables(spark, root).experiment_outcomes)


def guardrails(spark: SparkSession, root: str) -> DataFrame:
    return ab.guardrails(Tables(spark, root).experiment_outcomes)


def canary_gate(spark: SparkSession, root: str) -> DataFrame:
    return ab.canary_gate(Tables(spark, root).experiment_outcomes)


def revenue_uplift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ab.revenue_uplift(t.experiment_outcomes, t.food_orders)


def refire_value(spark: SparkSession, root: str) -> DataFrame:
    return ab.refire_value(Tables(spark, root).rail_impressions)


def shadow_gate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return release.shadow_gate(t.request_spans, t.request_scores)


def rollout_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole experiment read-out as one long table (section, name, value, passed)."""
    t = Tables(spark, root)
    o = t.experiment_outcomes
    lift = ab.ab_lift(o)
    parts = [
        lift.select(F.lit("lift").alias("section"), F.col("metric").alias("name"),
                    F.col("lift").alias("value"), (F.col("p_value") < 0.05).alias("passed")),
        lift.select(F.lit("p_value").alias("section"), F.col("metric").alias("name"),
                    F.col("p_value").alias("value"), (F.col("p_value") < 0.05).alias("passed")),
        ab.proportion_test(o).select(F.lit("proportion_test").alias("section"), F.lit("acceptance").alias("name"),
                                     F.col("p_value").alias("value"), (F.col("p_value") < 0.05).alias("passed")),
        ab.guardrails(o).select(F.lit("guardrail").alias("section"), F.col("rule").alias("name"),
                                F.col("delta").alias("value"), "passed"),
        release.shadow_gate(t.request_spans, t.request_scores).select(
            F.lit("shadow").alias("section"), F.col("metric").alias("name"), "value",
            (F.col("result") == "pass").alias("passed")),
        ab.canary_gate(o).select(F.lit("canary").alias("section"), F.col("stage").alias("name"),
                                 F.lit(None).cast("double").alias("value"), "passed"),
        ab.revenue_uplift(o, t.food_orders).filter(F.col("arm") == "treatment").select(
            F.lit("revenue").alias("section"), F.lit("yearly_uplift").alias("name"),
            F.col("yearly_uplift").alias("value"), (F.col("yearly_uplift") > 0).alias("passed")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
