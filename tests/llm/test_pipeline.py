from pathlib import Path

import corpus_pipeline


def test_stages_keep_columns_and_remove_copies(spark, data_dir: Path):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert 0 < docs.select("doc_id").distinct().count() < before
    assert docs.select("text").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_rows(spark, odd_documents):
    docs = odd_documents
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert {r["doc_id"] for r in docs.collect()} <= {6}
