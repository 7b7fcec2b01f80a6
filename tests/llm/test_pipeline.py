"""The stages of the corpus pipeline, on whole and on odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stagekit.llm import queries
from tests.conftest import extract_root

QUERIES = [
    queries.url_verdicts, queries.near_duplicate_documents, queries.formatted_chats, queries.document_languages, queries.benchmark_leaks,
    queries.documents_without_repeated_lines, queries.source_mix, queries.document_toxicity, queries.near_duplicate_embeddings, queries.document_secrets,
    queries.document_personal_data, queries.filter_interactions, queries.vector_clusters,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_queries_take_odd_tables(spark, query):
    assert query(spark, extract_root("odd")).count() > 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_documents(spark, name, stage):
    root = extract_root("odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.withColumns({c: F.lit(1) for c in ("key", "row", "hash", "id", "doc", "found", "covered", "size", "source_size", "target", "copies", "removed_lines", "runs")})
    kept = stage(spark, docs, root)
    assert kept.columns[: len(docs.columns)] == docs.columns and 0 < kept.count() <= docs.count()
    assert stage(spark, docs.limit(0), root).count() == 0


def test_language_stage_without_named_languages_and_with_unknown_ones(spark):
    rows = [(1, "some words"), (2, "123 456"), (3, None), (4, "слова " * 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}
    named = docs.withColumn("lang", F.when(F.col("doc_id") == 1, F.lit("en")))
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, named, "").collect()} == {1}


def test_pipeline_runs_through(spark):
    root = extract_root("sf0.001")
    mixed = corpus_pipeline.run(spark, root)
    assert mixed.where("copies not between 1 and 3").count() == 0
    assert 0 < mixed.count() < spark.read.parquet(f"{root}/documents.parquet").count()
