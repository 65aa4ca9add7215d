"""Stage reports as JSON, merged into one document.

Each stage writes its result table as JSON lines under its own folder. The
merge reads whichever stage folders exist (a missing stage is skipped, not
an error) and stacks them as (stage, row) with each row as JSON text, so
stages with different columns fit one document without gathering any
report into a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_report(df: DataFrame, base: str, stage: str) -> str:
    path = f"{base.rstrip('/')}/{stage}"
    df.write.mode("overwrite").json(path)
    return path


def merge_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    parts = []
    for p in paths:
        try:
            df = spark.read.json(p)
        except AnalysisException:
            continue
        stage = p.rstrip("/").rsplit("/", 1)[-1]
        parts.append(df.select(F.lit(stage).alias("stage"), F.to_json(F.struct(*df.columns)).alias("row")))
    if not parts:
        return spark.createDataFrame([], "stage string, row string")
    return reduce(DataFrame.unionByName, parts)
