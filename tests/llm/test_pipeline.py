"""The corpus pipeline from end to end."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, small_dir), name)
        assert docs.columns == columns and 0.5 * rows < docs.count() <= rows
        assert docs.where("n_chars != length(text)").isEmpty()
    packed = corpus_pipeline.packing(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_one_document_of_each_group_stays_with_repeated_rows_and_without_ids(spark, small_dir):
    one, two, near = (" ".join(f"{name}{i}" for i in range(80)) for name in ("one", "two", "near"))
    rows = [(1, one), (1, one), (None, one), (2, one), (None, two), (None, two), (None, near), (7, near + " more"), (8, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, small_dir).collect()
    assert sorted(kept, key=lambda r: r.text) == sorted([(1, one), (None, two), (7, near + " more"), (8, "alone here")], key=lambda r: r[1])


def test_empty_documents(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_odd_rows_and_clashing_names_in_every_stage(spark, small_dir):
    plain = " ".join(f"plain{i}" for i in range(90))
    long = " ".join(f"long{i}" for i in range(60_000))
    secret = " ".join(f"other{i}" for i in range(70)) + " password = Xk29fjQ81mzPq7"  # made up for the test
    names = ["text", "doc_id", "source", "cleaned", "group_key", "key", "document", "kept", "n_words", "removed", "lines", "id", "label"]
    rows = [(text, doc, source, *range(90, 100)) for text, doc, source in [
        (None, 1, "a"), ("", 2, "a"), (plain, 3, None), (plain, 3, None), (plain, None, "b"), (long, 5, ""), (secret, 6, "b"), (secret + " end", None, "b")]]
    docs = spark.createDataFrame(rows, "text string, doc_id long, source string, " + ", ".join(f"{n} long" for n in names[3:]))
    for name, stage in corpus_pipeline.STAGES:
        alone = stage(spark, docs, small_dir).collect()  # each stage bears the odd rows by itself
        assert alone
        if name != "packing":
            assert list(alone[0].asDict()) == names and all(tuple(r)[3:] == tuple(range(90, 100)) for r in alone)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, small_dir), "stage")
    left = sorted(r.text for r in docs.collect())
    assert len(left) == 3 and left[0] == long and left[1].startswith("other0") and "Xk29" not in left[1] and left[2] == plain
