"""The corpus pipeline on one stored folder of documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_filter_and_pass_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = whole = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == whole.columns and 0 < kept.count() < docs.count(), name
        docs = kept
    mixed = corpus_pipeline.mix_sources(spark, docs, folder).checkpoint()
    assert mixed.columns == whole.columns
    stored = corpus_pipeline.store_token_ids(spark, mixed, folder)
    assert stored.count() == mixed.count()


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    texts = [" ".join(f"{name}{k}" for k in range(80)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (0, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda row: row[1]) == [(1, texts[0]), (None, texts[1]), (0, texts[2])]


def test_stages_keep_columns_and_drop_only_rows_that_match(spark, scratch):
    """Made-up rows that share ids or have none; the columns are named like those that stages add."""
    item = " ".join(f"question{k}" for k in range(40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["one two three four five", f"before {item} after", None, "six seven eight nine ten eleven"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string, quality_score string"
    docs = spark.createDataFrame([(doc_id, text, "en", "a", 1, "r", "q") for doc_id in (None, 7) for text in texts], schema)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert clean.columns == docs.columns and clean.count() == 6 and clean.where(F.col("text").contains("question")).isEmpty()
    single = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert sorted(map(tuple, single.collect()), key=str) == sorted(map(tuple, docs.where("doc_id = 7").collect()), key=str)
    assert corpus_pipeline.mix_sources(spark, docs, scratch).columns == docs.columns


def test_the_whole_run_on_an_empty_table(spark, scratch):
    for name, schema in {"documents": "doc_id long, text string, lang string, source string, n_chars long",
                         "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
