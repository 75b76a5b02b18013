import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == before.columns, name
        assert 0.8 * before.count() <= docs.count() <= before.count(), name


def test_run_packs_what_is_left(spark):
    packed = corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0
    assert packed.count() > 0
