"""The corpus pipeline on a few made-up documents."""

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path):
    insults = ["blorghead", "snivvel"]  # made up for the test
    rows = [(i, " ".join(f"w{i}x{j % 17}{'abcdefghij'[i % 10]}" for j in range(40)) + (f" {insults[i % 2]}" * 2 if i % 5 == 0 else ""),
             "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "s0", 1) for i in range(1, 5)] + [(200, None, None, None, None), (201, "", "en", None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = corpus_pipeline.drop_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids.isdisjoint({101, 102, 103, 104, 201}) and len(ids) == 61
    assert corpus_pipeline.drop_near_copies(spark, kept, str(tmp_path)).columns == docs.columns
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.columns == ["doc_id", "ids", "decoded"]
    assert final.count() > 0 and {r.doc_id for r in final.collect()} <= ids


def test_repeated_and_missing_ids_count_as_rows(spark, tmp_path):
    """Made-up documents: some delivered twice, some without an id."""
    texts = [" ".join(f"{c}{i}" for i in range(8)) for c in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    once = [(1, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])]
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=lambda r: r[1]) == once
    repeated = spark.createDataFrame([(i, texts[0], "s") for i in [3] * 10 + [None] * 10], docs.schema)
    assert corpus_pipeline.mix(spark, repeated, str(tmp_path)).count() == 30  # one and a half times as many words


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["copies", "row_key", "taken_row", "kept_row", "id", "record", "rest", "body", "a.b"]
    rows = [(i, " ".join(f"{c}{i}" for i in range(9)), "s", *[f"{c}{n}" for n in names]) for i, c in enumerate("abc")]
    schema = ", ".join(["doc_id long, text string, source string", *[f"`{n}` string" for n in names]])
    for given in (rows, []):
        docs = spark.createDataFrame(given, schema)
        for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == set(given)
