from pyspark.sql import functions as F

import corpus_pipeline
from pairwatch.llm.stored import stored


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 50 != 0, F.col("text")))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, sf001), name.replace(" ", "-"))
        assert after.columns == docs.columns and after.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_empty_tables_pass_through(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
