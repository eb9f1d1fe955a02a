"""The corpus pipeline on the test tables."""

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        assert after.columns == docs.columns
        assert 0 < after.count() <= docs.count()
        assert after.where("n_chars <> char_length(text)").count() <= docs.where("n_chars <> char_length(text)").count()
        docs = after


def test_run_encodes_what_is_left(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert "tokens" in found.columns
    assert 0 < found.count() < spark.read.parquet(f"{small_dir}/documents.parquet").count()
