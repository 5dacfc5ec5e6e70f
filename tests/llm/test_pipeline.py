import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.materialize(stage(spark, docs, small), f"stage-{number}")
        sizes.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] > 0.7 * sizes[0]
    assert docs.where("not exact").count() == 0


def test_runs_over_nulls_and_repeated_rows(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(30))
    documents = [(1, passage, "en", None, 5), (1, passage, "en", None, 5), (2, None, None, "a", None), (None, "no id", "en", "b", 5), (3, "", "en", "a", 0)]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(1, 0), (2, 1), (None, 1), (3, None)], "doc_id long, toxic int"),
        "benchmark": ([(1, None), (None, "a b c")], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens > 0) for r in out) == [(False, 1, True), (False, 2, False), (False, 3, False), (True, 0, True)]
