import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    clean = [(n, " ".join(f"{c}word{chr(97 + n)}" for c in "abcdefghijklmnopqrstuvwxyz"), "en", "s", 0) for n in range(5)]
    leaked = " ".join(f"leak{chr(97 + n)}" for n in range(20))
    # The credential is made up for this test.
    rows = [*clean, (10, clean[0][1], "en", "s", 0), (11, leaked, None, "s", 0), (12, None, "en", "s", 0), (13, "...", "en", "s", 0),
            (14, "here is token = 0123456789abcdef0123", "en", "s", 0), (None, "row without id", "en", "s", 0), clean[1]]
    path = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {0, 1, 2, 3, 4, 14, None}
    assert docs.count() == 7
    assert kept[14] == "here is [secret]"
    packed = corpus_pipeline.run(spark, path)
    assert packed.count() == 7
    assert packed.select("sequence_id").distinct().count() == 1


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark, tmp_path):
    def text(name):
        return " ".join(f"{name}{chr(97 + n)}" for n in range(20))

    spark.createDataFrame([(1, text("leak"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, text("one")), (2, text("one")), (2, text("two")), (2, text("two")), (3, text("three")), (3, text("four")),
            (4, text("leak")), (4, text("clean")), (5, text("five")), (5, text("five").upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    found = sorted((r.doc_id, r.text.lower()) for r in docs.collect())
    assert found == sorted((n, text(name)) for n, name in ((1, "one"), (2, "two"), (3, "three"), (3, "four"), (4, "clean"), (5, "five")))


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "... 12", None), (4, "λόγος", None), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1, 4, None]


def test_columns_named_like_those_of_the_stages_stay(spark, tmp_path):
    own = ["score", "lang_pred", "ambiguous", "text_key", "row_key", "part", "kept", "secrets", "component_id"]
    rows = [(1, "some words of a text", "en", *own), (2, "other words " * 50_000, "en", *own), (3, None, "en", *own)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *own])
    spark.createDataFrame([(1, "an item of a benchmark that no text holds")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, nothing = stage(spark, docs, str(tmp_path)), stage(spark, nothing, str(tmp_path))
        assert docs.columns == nothing.columns == ["doc_id", "text", "lang", *own]
    assert sorted(tuple(r) for r in docs.collect()) == rows[:2]
    assert nothing.collect() == []
    assert corpus_pipeline.pack_sequences(spark, nothing, str(tmp_path)).collect() == []
