import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_tables)
        assert kept.columns == docs.columns, name
    assert corpus_pipeline.run(spark, small_tables).select("doc_id").distinct().count() > 0.5 * before
