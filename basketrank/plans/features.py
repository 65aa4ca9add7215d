"""Feature-matrix jobs: training matrices per split, live request features and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.operators import history
from basketrank.operators import matrix as mx
from basketrank.operators import scoring as sc
from basketrank.session import stored, work_path
from basketrank.sources.tables import Tables


def stats_of(t: Tables) -> mx.FeatureStats:
    return mx.fit_stats(t.diners, t.restaurants, t.menu_items, t.food_orders, t.order_lines, t.rail_impressions)


SPLITS = ["train", "validation", "test"]


def training_matrix(t: Tables, groups: list[str] = mx.FEATURE_PREFIXES, splits: list[str] = SPLITS) -> DataFrame:
    """Train, validation and test rows (gap days dropped) with every feature, or some splits and feature groups only."""
    rows = mx.rail_rows(t.rail_impressions).filter(F.col("split").isin(splits))
    return mx.assemble(rows, stats_of(t), groups)


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Ranker features from earlier days only, written as a train, a validation and a test table."""
    t = Tables(spark, root)
    rows = stored(history.point_in_time_features(t.rail_impressions, t.food_orders, t.order_lines), "dated_features")
    base = work_path(spark, "point_in_time_features")
    paths = [f"{base}/{split}" for split in ("train", "validation", "test")]
    for path in paths:
        rows.filter(F.col("split") == path.rsplit("/", 1)[1]).write.parquet(path)
    return spark.read.parquet(*paths)


def feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the matrices and write them partitioned by split; returns what was written."""
    t = Tables(spark, root)
    path = work_path(spark, "feature_build") + "/matrix"
    training_matrix(t).write.partitionBy("split").parquet(path)
    return spark.read.parquet(path)


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """The training columns for every live request and candidate item."""
    t = Tables(spark, root)
    rows = mx.request_rows(t.checkouts, t.menu_items, t.diners)
    return mx.assemble(rows, stats_of(t))


def cross_features(spark: SparkSession, root: str) -> DataFrame:
    """The 23 pairwise product features of every rail row."""
    m = training_matrix(Tables(spark, root), ["cross_"])
    return m.select(F.col("row_id").alias("interaction_id"), *sorted(c for c in m.columns if c.startswith("cross_")))


def semantic_features(spark: SparkSession, root: str) -> DataFrame:
    """Per rail row: text-vector similarity of the shown item with the cart and its derived columns."""
    m = training_matrix(Tables(spark, root), ["sem_"])
    return m.select(F.col("row_id").alias("interaction_id"), *sorted(c for c in m.columns if c.startswith("sem_")))


def affinity_features(spark: SparkSession, root: str) -> DataFrame:
    """Per rail row: whether the shown item fills a category the cart lacks, the
    user's share of that category, and whether it matches the user's veg habit."""
    m = training_matrix(Tables(spark, root), ["aff_"])
    return m.select(F.col("row_id").alias("interaction_id"), *sorted(c for c in m.columns if c.startswith("aff_")))


COMPOSITE = ["pmi_max", "sem_sim", "aff_fills_gap", "item_n30", "sem_complementarity", "item_bestseller"]


def score_composite(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by the mean of six max-normalised features."""
    m = training_matrix(Tables(spark, root), ["pmi_", "sem_", "aff_", "item_"], ["test"])
    s = sc.score_composite(m, COMPOSITE)
    return s.select(F.col("row_id").alias("interaction_id"), "score")


def entity_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Serving snapshots from the training matrix: one row per user, restaurant
    and item with its feature values (first non-null, else 0), and per-city
    means of the user features for users without history."""
    m = stored(training_matrix(Tables(spark, root)), "snapshot_matrix")  # read by each of the four snapshots
    return mx_snapshots(m)


def mx_snapshots(m: DataFrame) -> DataFrame:
    feats = mx.feature_columns(m.columns)
    groups = {"user": ("user_id", [c for c in feats if c.startswith("user_")]),
              "restaurant": ("restaurant_id", [c for c in feats if c.startswith("rest_")]),
              "item": ("item_id", [c for c in feats if c.startswith("item_")])}

    def newest(column):  # some rates change from day to day
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct("order_date", "row_id")))

    parts = []
    for entity, (key, cols) in groups.items():
        g = m.groupBy(key).agg(*[F.coalesce(newest(c), F.lit(0.0)).alias(c) for c in cols])
        parts.append(g.select(F.lit(entity).alias("entity"), F.col(key).alias("entity_key"),
                              F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                                                F.array(*[F.col(c) for c in cols])).alias("features")))
    ucols = groups["user"][1]
    city_src = m.select("user_id", "order_date", "row_id", *ucols, *[c for c in m.columns if c.startswith("ctx_city_")])
    city = F.coalesce(*[F.when(F.col(c) == 1.0, F.lit(c[len("ctx_city_"):])) for c in m.columns
                        if c.startswith("ctx_city_")], F.lit("unknown"))
    per_user = city_src.withColumn("_city", city).groupBy("user_id").agg(
        newest("_city").alias("_city"), *[newest(c).alias(c) for c in ucols])
    cm = per_user.groupBy("_city").agg(*[F.avg(c).alias(c) for c in ucols])
    parts.append(cm.select(F.lit("city").alias("entity"), F.col("_city").alias("entity_key"),
                           F.map_from_arrays(F.array(*[F.lit(c) for c in ucols]),
                                             F.array(*[F.col(c) for c in ucols])).alias("features")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
