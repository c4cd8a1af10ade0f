from __future__ import annotations

import pytest

import corpus_pipeline
from rareline.llm.packing import pack_documents, tokenizer_path
from tests.llm import made


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_and_hands_on(spark, data_root, name):
    folder = f"{data_root}/{name}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for stage, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, folder)
        docs.write.parquet(path := f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{stage}-{id(docs)}")
        docs = spark.read.parquet(path)
        assert docs.dtypes == columns
        if stage == "quality":
            assert 0.7 * before < docs.count() < before
        if stage == "near_duplicates":
            assert docs.count() == docs.select("doc_id", "text").distinct().count()


def test_stages_take_odd_and_no_documents(spark, sf001):
    for rows in (made.documents(), []):
        docs = spark.createDataFrame(rows, made.SCHEMA)
        for _, apply in corpus_pipeline.STAGES[:-1]:
            assert apply(spark, docs, sf001).columns == docs.columns
            assert (apply(spark, docs, sf001).count() > 0) == bool(rows)


def test_the_whole_pipeline_packs_what_is_left(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    everything = pack_documents(spark.read.parquet(f"{sf001}/documents.parquet"), tokenizer_path())
    assert packed.columns == everything.columns
    assert 0 < packed.count()
