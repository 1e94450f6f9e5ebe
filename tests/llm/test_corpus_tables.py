"""All corpus queries and the pipeline over small and odd sample tables."""

import hashlib

import pytest

import corpus_pipeline
from starmart.llm import queries

NAMES = ["repeated_passages", "token_counts", "byte_pair_round_trip", "source_mix", "token_files", "nearest_vectors",
         "near_duplicate_groups", "quality_rules", "personal_data_spans", "site_quality", "page_archives", "whitened_vectors"]


@pytest.mark.parametrize("name", NAMES)
def test_query_covers_the_odd_tables(spark, odd_dir, name):
    rows = getattr(queries, name)(spark, odd_dir).collect()
    if name == "nearest_vectors":
        assert {r.query_id % 50 for r in rows} == {0} and {r.rank for r in rows} == {1, 2, 3, 4, 5}
    elif name == "page_archives":
        assert len(rows) == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    elif name == "whitened_vectors":
        assert {r.component for r in rows} == {1, 2, 3, 4}
    elif name != "token_counts":
        assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()


def test_decoding_gives_the_texts_back(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for row in queries.byte_pair_round_trip(spark, odd_dir).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_pipeline_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns, name
        after = docs.count()
        assert 0 < after <= 2 * before if name == "source mix" else 0 < after <= before
        before = after
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert coded.count() == before
