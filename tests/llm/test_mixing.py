import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from platebook.llm.mixing import (
    _sample_hash,
    compute_document_sizes,
    mix,
    plan_mix,
    plan_nested_mixes,
    with_sample_counts,
)
from tests.llm.support import (
    BLANK_TEXTS,
    make_corpus,
    collect_checked_records,
    split_words,
)
from tests.support import make_df, get_executed_plan, collect_sorted_rows

COLUMNS = "doc_id long, text string, source string"
SIZE_COLUMNS = "doc_id long, source string, size long"


@pytest.fixture(scope="module")
def sizes(spark):
    """Return skewed document sizes, with one source large enough that its boundary bucket must be split."""
    source_expr = (
        "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN 'cool' END source"
    )
    return spark.range(60_000).selectExpr("id doc_id", source_expr, "id * id % 97 size")


def test_allocates_budget_by_weight_and_redistributes_excess_from_capped_sources(spark):
    sizes_df = make_df(
        spark,
        SIZE_COLUMNS,
        [(1, "B", 10), (2, "a", 1000), (3, "é", 400), (4, None, 590), (5, "𝄞", 0)],
    )
    plan = plan_mix(sizes_df, (3, 1, 2), budget=1.5, max_epochs=2)
    assert collect_sorted_rows(
        with_sample_counts(sizes_df, plan), "source", "source_size", "target", "copies"
    ) == [
        (None, 590, 1090, 2),
        ("B", 10, 20, 2),
        ("a", 1000, 1090, 1),
        ("é", 400, 800, 2),
        ("𝄞", 0, 0, 0),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_threshold_sampling_matches_sorting_by_sample_hash(spark, sizes):
    planned_df = with_sample_counts(
        sizes,
        plan_mix(sizes, {"hot": 5, "cool": 1, None: 0.5}, budget=0.9, max_epochs=2),
    )
    for _, docs in (
        planned_df.withColumn("draw", _sample_hash(lit(0)))
        .toPandas()
        .groupby("source", dropna=False)
    ):
        docs = docs.sort_values("draw").query("size > 0")
        full_epochs, remainder = divmod(docs.target.iloc[0], docs["size"].sum())
        assert (
            docs.copies
            == full_epochs + (docs["size"].cumsum() - docs["size"] / 2 < remainder)
        ).all()


def test_mixes_are_nested_and_independent_of_partitioning(spark, sizes):
    def collect_copy_counts(plan):
        return collect_sorted_rows(with_sample_counts(sizes, plan), "doc_id", "copies")

    small, medium, large = map(
        collect_copy_counts,
        plan_nested_mixes(sizes, [1], [0.4, 0.41, 1.7], max_epochs=3),
    )
    assert small != medium != large
    assert all(
        small_row <= medium_row <= large_row
        for small_row, medium_row, large_row in zip(small, medium, large, strict=True)
    )
    assert (
        collect_copy_counts(plan_mix(sizes.repartition(5), [1], 0.41, max_epochs=3))
        == medium
    )


def test_excludes_boundary_ties_and_unweighted_sources(spark):
    sizes_df = make_df(spark, SIZE_COLUMNS, [(1, "a", 10), (2, "b", 10)])
    plan = plan_mix(sizes_df, {"a": 1}, budget=0.25, max_epochs=2)
    assert collect_sorted_rows(
        with_sample_counts(sizes_df, plan), "target", "copies"
    ) == [(0, 0), (5, 0)]


def test_upsamples_edge_case_rows_to_max_epochs_without_python_udfs(spark):
    texts = [*BLANK_TEXTS, "a b c", "word " * 200_000]
    rows = [
        (doc_id, text, random.Random(doc_id).choice(["a", "a", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(9, "x", "a"), (9, "x", "a"), (None, "y", None)]
    docs_df = make_corpus(spark, rows, COLUMNS)
    sizes_df = compute_document_sizes(docs_df)
    assert Counter(collect_sorted_rows(sizes_df)) == Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    mixed_df = mix(docs_df, plan_mix(sizes_df, [1], budget=5, max_epochs=2))
    actual = Counter(
        (row["doc_id"], row["text"], row["source"], row["epoch"])
        for row in collect_checked_records(mixed_df, "epoch")
    )
    assert actual == Counter((*row, epoch) for row in rows for epoch in (0, 1))
    assert not re.search("Python|Arrow|Sort", get_executed_plan(mixed_df))


def test_handles_empty_corpus(spark):
    docs_df = make_corpus(spark, [], COLUMNS)
    assert mix(
        docs_df, plan_mix(compute_document_sizes(docs_df), [1], budget=1, max_epochs=1)
    ).isEmpty()
