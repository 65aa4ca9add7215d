"""The corpus pipeline over the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_stages_filter_and_encode(spark):
    folder = data_root("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0.5 * docs.count() < out.count() < docs.count()
    assert out.groupBy("doc_id").count().filter("count > 1").count() == 0
    assert out.filter(F.size("ids") != F.col("n_tokens")).count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
