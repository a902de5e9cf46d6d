from pyspark.sql import functions as F

from footfall.llm.samples import labelled_texts


def test_every_label_is_sampled(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), F.when(F.col("id") % 8000 == 7, "rare").when(
        F.col("id") % 40 == 1, "some").otherwise("most").alias("label"))
    found = {r.label: r["count"] for r in labelled_texts(docs, docs, 1000, 50).groupBy("label").count().collect()}
    assert found["rare"] == 5 and 25 <= found["some"] <= 80 and 850 <= found["most"] <= 1100


def test_a_repeated_document_counts_once(spark):
    docs = spark.range(3000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("doc_id"), F.lit("text").alias("text"), F.lit("a").alias("label"))
    assert labelled_texts(docs, docs, 5000).count() == 1001
    assert 60 <= labelled_texts(docs, docs, 100).count() <= 140
