"""The ready-made queries on the sample tables."""

import pytest
from pyspark.sql.functions import avg, col

from platebook.llm import queries
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
    ],
    ids=["repeated passages", "exact copies"],
)
def test_query_matches_reference_sql(spark, small, query, sql):
    assert_matches_sql(query(spark, small), sql, small)


@pytest.mark.parametrize(
    "query",
    [
        queries.recurring_lines,
        queries.benchmark_leaks,
        queries.near_copies,
        queries.secret_spans,
    ],
    ids=lambda query: query.__name__,
)
def test_returns_one_row_per_document(spark, small, query):
    assert [
        row[:1] for row in collect_sorted_rows(query(spark, small))
    ] == collect_sorted_rows(queries.read_table(spark, small), "doc_id")


def test_source_mix_is_within_half_a_document_of_each_target(spark, large):
    docs = queries.source_mix(spark, large).toPandas()
    sources = docs.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert sources.target.sum() == pytest.approx(1.5 * docs["size"].sum())
    assert (docs.taken <= 2 * docs["size"]).all()


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, large):
    held_out = queries.language_model_scores(spark, large).where("held_out").toPandas()
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_language_identification_accuracy_on_held_out_documents(spark, large):
    held_out = (
        queries.languages(spark, large)
        .where("held_out")
        .join(queries.read_table(spark, large), "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.99
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large):
    labels = queries.read_table(spark, large, "labels")
    held_out = (
        queries.toxicity_scores(spark, large)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert held_out.query("toxic == 1").predicted.mean() > 0.85
    assert held_out.query("predicted == 1").toxic.mean() > 0.9
