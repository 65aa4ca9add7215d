"""Jobs over stored tables: job(spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.llm import (bin_slack, bloom_lm, chosen_paths, decontaminate, kneser_ney, language_id, main_text, piece_codec,
                            ring_shards, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int):
    """A document's part by its id, from 0."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a language model of four fifths of the documents."""
    return bloom_lm.score_texts(_table(spark, folder, "documents"), _fold(5) != 1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 training shards of equal row counts."""
    return ring_shards.shard_documents(_table(spark, folder, "documents"), 40)


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = piece_model()
    docs = piece_codec.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return piece_codec.decode_ids(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    model = language_id.fit_language_model(docs.filter("not held_out"))
    return language_id.identify_languages(docs.drop("lang"), model).drop("text")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its number of links."""
    return chosen_paths.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is good enough."""
    return kneser_ney.classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 2,048 tokens, each document closed by id 1."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = bin_slack.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, 2048)
    return bin_slack.number_sequences(pieces).select(
        "doc_id", "start", "length", "ids_crc32", F.col("row_length").alias("doc_tokens"), "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding, in steps of 1/256, on the first four principal components with variance one."""
    rows = _table(spark, folder, "embeddings").select("vec_id", whitening.whole_numbers("embedding", 256).alias("x"))
    model = whitening.fit_whitening(rows, "x", 4)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*[F.lit(float(v) / model.trace) for v in model.values]).cast("array<double>")
    return whitening.whiten(rows, "x", model).select(
        "vec_id", F.posexplode("whitened").alias("at", "white"), "deviation").select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), F.col("white").alias("whitened"),
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
