"""The corpus pipeline over a stored table and over its odd copy."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, data_root, tables):
    folder = f"{data_root}/{tables}" if tables != "odd" else f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == (columns if name != "sharding" else [*columns, "shard"])
        left.append(docs.select("doc_id").distinct().count())
    assert left == sorted(left, reverse=True) and left[2] > 0.6 * left[0] > 0
    assert docs.agg({"shard": "max"}).first()[0] == 15
