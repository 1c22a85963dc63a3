import corpus_pipeline
from tests.llm.rows import documents


def test_stages_keep_clean_documents(spark, tmp_path):
    text = lambda k, n=40: " ".join(f"word{k}x{i}" for i in range(n))
    item = " ".join(f"item{i}" for i in range(20))
    rows = [(i, text(i), "en", f"s{i % 3}") for i in range(30)]
    rows += [
        (100, text(1) + " ", "en", "s0"),  # a copy but for a blank; the longer one stays
        (101, text(2, 39) + " other", "en", "s0"),  # nearly a copy
        (102, text(102) + " " + item, "en", "s1"),  # holds a test item
        (103, "12 34", "en", "s1"), (104, None, None, None), (105, text(105), None, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == {*range(30), 100, 105} - {1}
    assert len(kept) == 31 and min(r.copies for r in kept) == 1


def test_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0


def test_stages_leave_columns_of_any_name_alone(spark, tmp_path):
    names = ["_row", "_id", "_sha", "_doc_sha", "_gone", "_leak", "_source", "weight", "block", "hash", "row"]
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(30))
    rows = documents(spark, [(i, text(i % 25), "en", "s") for i in range(30)])
    docs = rows.selectExpr("*", *[f"concat('{name}', doc_id) as {name}" for name in names])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text(3))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == [*docs.columns, "copies", "block_", "weight_"]
    rows = kept.collect()
    assert len(rows) == 24 and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
