"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.llm import chosen_paths, decontaminate, kneser_ney, language_id, piece_codec
from basketrank.llm.queries import piece_model
from basketrank.session import work_path

LEAST_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go."""
    model = language_id.fit_language_model(docs)
    named = language_id.identify_languages(docs, model, "_language", "_language_score")
    return named.filter((F.col("_language") != language_id.UNKNOWN)
                        & (F.col("_language_score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted ones of their language."""
    return kneser_ney.keep_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Rows that repeat an id and its text are one document.
    """
    groups = chosen_paths.near_duplicates(docs)
    extra = groups.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("group_id")).alias("extra")).filter("extra")
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's piece ids and their number."""
    return piece_codec.encode_texts(docs, piece_model()).withColumn("n_tokens", F.size("ids")).drop("text")


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("one_of_each", one_of_each),
    ("no_benchmark_text", no_benchmark_text),
    ("encoded", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
