"""Learned-ranking jobs: first stage, pairwise booster, settings search, re-ranker,
explanations, the model store and the whole two-stage training run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import lit_date, test_rows
from basketrank.operators import matrix as mx
from basketrank.operators import models as ml
from basketrank.operators import retraining as rt
from basketrank.operators import scoring as sc
from basketrank.operators.saved_ranker import score_rows
from basketrank.plans.features import stats_of, training_matrix
from basketrank.session import work_path
from basketrank.sources.tables import Tables

SHORTLIST = 30


def stored_matrix(spark: SparkSession, t: Tables) -> tuple[DataFrame, list[str]]:
    """The training matrix written once to the shared work folder (cutting its
    lineage) with propensity weights on train rows, and its feature columns."""
    path = work_path(spark, "matrix") + "/m"
    m = training_matrix(t)
    w = sc.ips_weights(t.rail_impressions)
    m = ml.ips_column(m, w)
    m.write.partitionBy("split").parquet(path)
    out = spark.read.parquet(path)
    return out, mx.feature_columns(out.columns)


def _splits(m: DataFrame):
    return (m.filter(F.col("split") == "train"), m.filter(F.col("split") == "validation"),
            m.filter(F.col("split") == "test"))


def first_stage(spark: SparkSession, t: Tables):
    m, cols = stored_matrix(spark, t)
    train, val, test = _splits(m)
    model = ml.fit_pointwise(train, val, cols)
    return model, m, cols


def pointwise_ranker(spark: SparkSession, root: str) -> DataFrame:
    """Add-to-cart probability of every test row from weighted boosted trees."""
    model, m, cols = first_stage(spark, Tables(spark, root))
    test = m.filter(F.col("split") == "test")
    return ml.predict(model, test, cols).select(F.col("row_id").alias("interaction_id"), "score")


def lambda_ranker(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by boosted trees fitted to NDCG-weighted pairwise gradients."""
    m, cols = stored_matrix(spark, Tables(spark, root))
    train, _, test = _splits(m)
    trees, rate = ml.fit_lambda_ranker(train, cols)
    return ml.lambda_scores(trees, rate, test, cols).select(F.col("row_id").alias("interaction_id"), "score")


def hyperparameter_search(spark: SparkSession, root: str) -> DataFrame:
    """The 27 first-stage settings ranked by validation NDCG@5 with their gain over the default."""
    m, cols = stored_matrix(spark, Tables(spark, root))
    train, val, _ = _splits(m)
    return ml.grid_search(train, val, cols).select("rank", "setting", "max_depth", "step_size", "feature_fraction",
                                                   "ndcg_5", "gain_over_default", "is_default")


def shortlisted(model, m: DataFrame, cols: list[str], n: int = SHORTLIST) -> DataFrame:
    s = ml.predict(model, m, cols, "l1_score")
    return sc.shortlist(s.withColumn("score", F.col("l1_score")).withColumn("interaction_id", F.col("row_id")),
                        n).drop("score", "interaction_id")


def reranker(spark: SparkSession, root: str) -> DataFrame:
    """Second-stage accept probability of the test shortlist (top 30 by first-stage score)."""
    model, m, cols = first_stage(spark, Tables(spark, root))
    short = shortlisted(model, m, cols)
    l2 = ml.fit_reranker(short.filter(F.col("split") == "train"), cols)
    out = ml.rerank(l2, short.filter(F.col("split") == "test"), cols)
    return out.select(F.col("row_id").alias("interaction_id"), "order_id", "rank", "l1_score", "l2_score")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty first-stage features by split gain and each feature group's percentage."""
    model, _, cols = first_stage(spark, Tables(spark, root))
    return ml.feature_importance(model, cols)


def feature_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute Shapley value per first-stage feature over the test rows."""
    model, m, cols = first_stage(spark, Tables(spark, root))
    return ml.feature_attribution(model, m.filter(F.col("split") == "test"), cols)


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Save the first- and second-stage models with their feature list, scaling
    statistics and item vectors, reload them, and check that reloaded models
    score the test rows identically; a missing artefact disables only its stage."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import GBTClassificationModel
    from basketrank.operators import items as it
    t = Tables(spark, root)
    model, m, cols = first_stage(spark, t)
    short = shortlisted(model, m, cols)
    l2 = ml.fit_reranker(short.filter(F.col("split") == "train"), cols)
    train = m.filter(F.col("split") == "train")
    scaling = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v"))
                                               for c in cols])).alias("s")).groupBy(F.col("s.feature").alias("feature")) \
        .agg(F.avg("s.v").alias("mean"), F.stddev_pop("s.v").alias("std"))
    path = work_path(spark, "model_store")
    ml.save_models(path, {"l1": model, "l2": l2}, cols, scaling, it.tfidf_embeddings(t.menu_items))
    loaded = ml.load_models(path, {"l1": GBTClassificationModel, "l2": PipelineModel,
                                   "sequence": PipelineModel})
    test = m.filter(F.col("split") == "test")
    a = ml.predict(model, test, cols).select("row_id", F.col("score").alias("a"))
    b = ml.predict(loaded["l1"], test, cols).select("row_id", F.col("score").alias("b"))
    d1 = a.join(b, "row_id").agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("d")).first()["d"]
    ts = short.filter(F.col("split") == "test")
    c = ml.rerank(l2, ts, cols).select("row_id", F.col("l2_score").alias("a"))
    e = ml.rerank(loaded["l2"], ts, cols).select("row_id", F.col("l2_score").alias("b"))
    d2 = c.join(e, "row_id").agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("d")).first()["d"]
    n_feat = loaded["features"].count() if loaded["features"] is not None else 0
    rows = [("l1", True, loaded["l1"] is not None, loaded["l1"] is not None, float(d1 or 0.0), n_feat),
            ("l2", True, loaded["l2"] is not None, loaded["l2"] is not None, float(d2 or 0.0), n_feat),
            ("sequence", False, loaded["sequence"] is not None, loaded["sequence"] is not None, None, n_feat),
            ("scaling", True, loaded["scaling"] is not None, True, None, n_feat),
            ("item_vectors", True, loaded["item_vectors"] is not None, True, None, n_feat)]
    return spark.createDataFrame(rows, "artefact string, saved boolean, loaded boolean, stage_enabled boolean, "
                                       "max_score_diff double, n_features bigint")


def saved_model_scores(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Test impressions scored by a ranker that was trained elsewhere and saved at ``model_path``."""
    t = Tables(spark, root)
    rows = test_rows(t.rail_impressions).select("interaction_id", "item_id", "position", "cart_size")
    menu = t.menu_items.select("item_id", "price", "is_bestseller")
    return score_rows(rows.join(menu, "item_id", "left"), model_path).select("interaction_id", "score")


def retrain(spark: SparkSession, root: str, folder: str, as_of: dt.date = C.DATA_END) -> DataFrame:
    """One weekly retraining in ``folder``: train, compare with the ranker in use, and log the decision.

    Before the first decision the ranker in use is one trained as of a week earlier.
    Called again for a date that was decided, it returns that decision.
    """
    t, versions = Tables(spark, root), rt.RankerVersions(spark, folder)
    if as_of not in versions.decisions():
        champion = versions.champion() or as_of - dt.timedelta(days=7)
        rows = mx.rail_rows(t.rail_impressions).filter(F.col("order_date") <= lit_date(as_of))
        path = work_path(spark, "retraining_matrix")
        mx.assemble(rows.filter(F.col("order_date") >= lit_date(as_of - dt.timedelta(days=140))), stats_of(t)).write.parquet(path)
        matrix = spark.read.parquet(path)
        for version in (champion, as_of):
            if not versions.has(version):
                columns = mx.feature_columns(matrix.columns)
                versions.save(version, rt.train_ranker(rt.window_rows(matrix, version)[0], columns), columns)
        rankers = {"champion": versions.load(champion), "challenger": versions.load(as_of)}
        versions.decide(as_of, champion, rt.compare(rt.window_rows(matrix, as_of)[1], rankers, t.menu_items))
    return versions.decision(as_of)


def retraining_run(spark: SparkSession, root: str) -> DataFrame:
    """Last week's ranker against a newly trained one on the recent holdout, and whether the new one takes over."""
    return retrain(spark, root, work_path(spark, "rankers")).select("metric", "champion", "challenger", "ok", "promoted")
