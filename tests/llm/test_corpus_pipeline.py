"""Stages of the corpus pipeline on documents whose ids are missing or shared."""

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, n int"
ITEM = "which old river flows past our quiet town before it finally meets the sea"


def kept(stage, spark, rows, folder=""):
    docs = stage(spark, spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], SCHEMA), str(folder))
    assert docs.columns == ["doc_id", "text", "n"]
    return sorted(r.n for r in docs.collect())


def test_a_leak_drops_only_its_own_row(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, ITEM), (None, "clean"), (5, f"so {ITEM}"), (5, "clean too"), (6, None)]
    assert kept(corpus_pipeline.drop_leaks, spark, rows, tmp_path) == [1, 3, 4]


def test_rows_that_repeat_id_and_text_leave_one(spark):
    rows = [(3, "one two three four"), (7, "one two three four"), (7, "one two three four"), (None, "one two three four"),
            (None, "other words stand here"), (None, "other words stand here")]
    copies, near = (kept(f, spark, rows) for f in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies))
    assert len(copies) == 2 and copies[0] in (1, 2) and copies[1] in (4, 5)
    assert len(near) == 2 and near[0] == 0 and near[1] in (4, 5)
