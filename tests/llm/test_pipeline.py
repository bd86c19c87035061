import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_tables)
        assert left.columns == docs.columns
        assert left.count() > 0.6 * docs.count()
    encoded = corpus_pipeline.run(spark, small_tables)
    assert encoded.filter("n_tokens > 0").count() > 0.5 * docs.count()


def test_stages_take_odd_and_empty_tables(spark, small_tables):
    clash = ["n_words", "n_removed", "score", "_row", "row", "fingerprint", "item_id"]
    rows = [(1, None), (None, "one two"), (None, None), (2, ""), (3, "clean words " * 3), (3, "clean words " * 3)]
    docs = spark.createDataFrame([(i, t, *range(len(clash))) for i, t in rows], "doc_id long, text string, " + ", ".join(f"{c} int" for c in clash))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_tables)
        assert left.columns == docs.columns, name
        assert "one two" in {r.text for r in left.collect()}, name
        assert stage(spark, docs.limit(0), small_tables).count() == 0, name
