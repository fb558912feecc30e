import corpus_pipeline


def test_stages_on_a_small_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    size = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd).cache()
        assert after.columns == docs.columns, name
        assert after.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
        assert 0 < after.count() <= docs.count()
        docs = after
    assert 0.3 * size < docs.count() < size
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_null_and_repeated_ids(spark, odd):
    """A row is kept, dropped or shortened by its own text, also where its doc_id is null or another row's."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    good = [r.text for r in corpus_pipeline.keep_good_documents(spark, docs, odd).where("n_chars > 1500").orderBy("doc_id").limit(4).collect()]
    passage = " ".join(f"word{n}" for n in range(60))
    own = [(None, good[0]), (None, "bad"), (900_001, good[1]), (900_001, "bad"), (900_001, None)]
    rows = spark.createDataFrame([(n, text, "en", "web", len(text or "")) for n, text in own], "doc_id long, text string, lang string, source string, n_chars long")
    rows = rows.select(*docs.columns)
    kept = corpus_pipeline.keep_good_documents(spark, docs.unionByName(rows), odd).where("doc_id IS NULL OR doc_id = 900001").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, good[0]), (900_001, good[1])]

    distinct = corpus_pipeline.keep_one_of_near_duplicates(spark, rows, odd).collect()
    assert sum(r.doc_id is None for r in distinct) == 2

    own = [(1, passage), (2, f"{passage} first"), (2, f"{passage} second end"), (None, passage)]
    rows = spark.createDataFrame([(n, text, "en", "web", len(text)) for n, text in own], rows.schema)
    left = corpus_pipeline.cut_repeated_passages(spark, rows, odd).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, passage), (1, passage), (2, "first"), (2, "second end")]
