"""Reading and writing the base tables.

Every table has an explicit schema so reads never infer types, and scans
prune columns and push filters down to Parquet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
DT, TS = T.DateType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHECKOUT_ITEM = _schema(("item_id", S), ("name", S), ("category", S), ("price", D),
                        ("quantity", I), ("source", S))
SHOWN_REC = _schema(("item_id", S), ("position", I), ("score", D))

SCHEMAS: dict[str, T.StructType] = {
    "diners": _schema(("user_id", S), ("city", S), ("user_type", S), ("signup_date", DT),
                      ("is_veg_preference", B), ("dinner_only", B), ("avg_budget", D)),
    "restaurants": _schema(("restaurant_id", S), ("restaurant_name", S), ("city", S),
                           ("cuisine_type", S), ("price_tier", S), ("price_multiplier", D),
                           ("avg_rating", D), ("is_chain", B)),
    "menu_items": _schema(("item_id", S), ("restaurant_id", S), ("item_name", S),
                          ("category", S), ("sub_category", S), ("price", D), ("is_veg", B),
                          ("is_bestseller", B)),
    "food_orders": _schema(("order_id", S), ("user_id", S), ("restaurant_id", S),
                           ("order_date", DT), ("order_hour", I), ("order_minute", I),
                           ("mealtime", S), ("city", S), ("total_amount", D),
                           ("item_count", I), ("is_weekend", B)),
    "order_lines": _schema(("order_id", S), ("item_id", S), ("item_name", S), ("category", S),
                           ("price", D), ("quantity", I), ("is_addon", B),
                           ("position_in_cart", I)),
    "rail_impressions": _schema(("interaction_id", S), ("order_id", S), ("user_id", S),
                                ("restaurant_id", S), ("item_id", S), ("position", I),
                                ("impression", B), ("click", B), ("add_to_cart", B),
                                ("cart_state", S), ("cart_size", I), ("mealtime", S),
                                ("city", S), ("is_weekend", B), ("fire_sequence", I),
                                ("order_date", DT), ("order_hour", I)),
    "checkouts": _schema(("order_id", S), ("user_id", S), ("restaurant_id", S),
                         ("items", T.ArrayType(CHECKOUT_ITEM)), ("total", D),
                         ("meal_period", S), ("city", S),
                         ("recs_shown", T.ArrayType(SHOWN_REC)),
                         ("recs_accepted", T.ArrayType(S)), ("ts", TS),
                         ("fire_sequence", I)),
    "event_log": _schema(("log_offset", L), ("topic", S), ("kafka_partition", I),
                         ("msg_key", S), ("arrival_ts", TS), ("payload", S)),
    "experiment_outcomes": _schema(("outcome_id", S), ("user_id", S), ("arm", S), ("stage", S),
                                   ("ts", TS), ("aov", D), ("accepted", I), ("items", I),
                                   ("abandoned", B), ("completion_time", D),
                                   ("dismissed", B), ("crashed", B)),
    "request_spans": _schema(("request_id", S), ("ts", TS), ("system", S), ("stage", S),
                             ("latency_ms", D), ("status", S)),
    "request_scores": _schema(("request_id", S), ("item_id", S), ("system", S), ("model_version", S),
                              ("score", D), ("accepted", B)),
    "item_stock": _schema(("item_id", S), ("restaurant_id", S), ("units_on_hand", I),
                          ("updated_at", TS)),
}


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{table}"


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
               columns: list[str] | None = None) -> DataFrame:
    """Load one base table with its declared schema, optionally only some columns.

    ``fmt`` is ``parquet`` (one file or folder per table) or ``csv`` (a
    headered folder per table).
    """
    schema = SCHEMAS.get(table)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        df = reader.parquet(table_path(root, table))
    elif fmt == "csv":
        df = reader.option("header", "true").csv(table_path(root, table, "csv"))
    elif fmt == "json":
        df = reader.json(table_path(root, table, "json"))
    else:
        raise ValueError(f"unsupported format {fmt}")
    return df.select(*columns) if columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Any other error is raised, so a passing fault never looks like an empty table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.option("basePath", path).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a table, optionally partitioned (for facts, by date)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", "true").csv(path)
    else:
        w.format(fmt).save(path)


class Tables:
    """Lazy access to the tables under one root folder: ``Tables(spark, root).food_orders``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root", "fmt"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]
