"""Reports that join several tables, each against SQL that states its result."""

import pytest

from footfall.plans import mobility, recommend, text


def test_evaluation_covers_every_test_document(spark, sf001):
    got = text.category_model_evaluation(spark, sf001).collect()
    labels = spark.read.parquet(f"{sf001}/doc_labels.parquet").dropna().distinct()
    corpus = spark.read.parquet(f"{sf001}/corpus.parquet").selectExpr("path", "conv(substring(md5(content), 1, 8), 16, 10) >= 0.7 * 4294967296 AS tests")
    assert sum(r.docs for r in got) == labels.join(corpus.filter("tests"), "path").join(
        text.corpus_tokenize(spark, sf001).selectExpr("doc_id AS path"), "path").count()
    assert sum(r.docs for r in got if r.category == r.predicted) > 0.5 * sum(r.docs for r in got)


def test_typed_sightings_are_written_by_feed(spark, sf0001, tmp_path):
    mobility.run_cell_records_ingest(spark, sf0001, str(tmp_path / "sightings"))
    stored = spark.read.parquet(str(tmp_path / "sightings"))
    whole = mobility.cell_records_ingest(spark, sf0001)
    assert sorted(map(str, stored.select(whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_one_list_is_written_per_viewer_and_model(spark, sf0001, tmp_path):
    recommend.run_job_recommendations(spark, sf0001, str(tmp_path / "lists"))
    lists = spark.read.parquet(str(tmp_path / "lists"))
    viewers = recommend.viewed(spark, sf0001).select("user_id").distinct().count()
    assert lists.count() == 2 * viewers == lists.select("user_id", "model").distinct().count()
    assert lists.selectExpr("sum(size(items))").first()[0] == recommend.job_recommendations(spark, sf0001).count()
