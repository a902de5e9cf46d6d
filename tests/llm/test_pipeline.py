import os

import corpus_pipeline
from footfall.llm import near_duplicates


def test_stages_keep_the_columns_and_take_effect(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    docs = first = spark.read.parquet(os.path.join(root, "documents.parquet"))
    rows = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, root)
        result.write.parquet(str(tmp_path / name))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == first.columns
            docs = spark.read.parquet(str(tmp_path / name))
            rows.append(docs.count())
        if name == "near-duplicates":
            groups = near_duplicates.near_duplicate_groups(docs)
            assert groups.select("component_id").distinct().count() == docs.count()
    assert 0 < rows[2] < rows[1] < rows[0] and rows[3] == rows[2]
    pieces = spark.read.parquet(str(tmp_path / "packing"))
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
