import corpus_pipeline


def test_stages_keep_their_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.columns == docs.columns, name
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    mixed = corpus_pipeline.mix_sources(spark, docs, root)
    assert set(docs.columns) < set(mixed.columns) and mixed.count() >= docs.count()
