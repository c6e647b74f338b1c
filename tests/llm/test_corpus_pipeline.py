import corpus_pipeline


def test_pipeline_stages(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == documents.columns
        docs = kept
    assert 0 < corpus_pipeline.run(spark, odd).count() <= 2 * docs.count()
