import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from platebook.llm.batches import expand, chunk_slices
from platebook.llm.bloom import BloomFilter
from platebook.llm.components import find_connected_components
from platebook.llm.parcels import pack_groups, unpack_groups
from platebook.llm.steps import sample_per_label
from platebook.llm.words import Words
from tests.llm.support import split_words
from tests.support import make_df, get_executed_plan, collect_sorted_rows

TEXTS = st.lists(
    st.none() | st.text("ab\0é𝄞  \n\v", max_size=40), min_size=1, max_size=6
)


def have_same_grouping(left: list, right: list) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
@example(["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8, "a", "a\0"], 1)
def test_window_hashes_match_iff_words_match(texts, width):
    hashes, counts = Words.spaced(pa.array(texts, pa.string())).windows(width)
    tokenized = [split_words(text) for text in texts]
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    assert counts.tolist() == [len(doc_windows) for doc_windows in windows]
    assert have_same_grouping(
        hashes.tolist(), [window for doc_windows in windows for window in doc_windows]
    )


def test_plain_words_ignore_case_and_punctuation():
    raw, normalized = (
        Words.plain(pa.array([text])) for text in ("«ÉTÉ»—x1, “Ünd”。y", "été x1 ünd y")
    )
    assert raw.hashes().tolist() == normalized.hashes().tolist()


def test_chunk_slices_cover_each_text_once_without_splitting_it():
    texts = pa.array(["abc", None, "x" * 50, "", "abcd", "abcd", "abcd"])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts, 8)]
    assert len(chunks) > 2 and sum(chunks, []) == texts.to_pylist()


@pytest.mark.parametrize(
    "size", [100_000, 2_000_000], ids=["cut batches", "gathered batches"]
)
def test_expand_processes_each_document_once_in_chunks_near_target_size(spark, size):
    def with_chunk_size(chunk):
        return {"id": chunk["id"], "bytes": [1000 * len(chunk)] * len(chunk)}

    docs_df = spark.range(7000, numPartitions=1).withColumn("text", lit("x" * 1000))
    ids, sizes = zip(
        *collect_sorted_rows(
            expand(docs_df, with_chunk_size, "id long, bytes long", size)
        ),
        strict=True,
    )
    assert ids == tuple(range(7000))
    assert size <= max(sizes) <= 2 * size


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_packed_groups_round_trip_through_sliced_and_chunked_arrays(kind):
    groups = [[0, 1], [], [2], [3, 4, 5]]
    packed = pack_groups(np.array([len(group) for group in groups]), np.arange(6)).cast(
        kind
    )
    for array in (packed, pa.chunked_array([packed[:1], packed[1:]])):
        for row_slice in (
            slice(start, end) for start in range(5) for end in range(start, 5)
        ):
            assert unpack_groups(array[row_slice], np.int64).tolist() == sum(
                groups[row_slice], []
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select(
        when(col("id") < 900, col("id") % 300).otherwise(col("id")).alias("key")
    )
    unique_df, candidates_df = BloomFilter.of_repeated_keys(df, col("key")).split(
        df, col("key")
    )
    assert candidates_df.filter("key < 300").count() == 900
    assert candidates_df.count() == 20_000 - unique_df.count() < 1100
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)


def test_sample_per_label_caps_large_labels_and_keeps_all_values_of_small_ones(spark):
    df = spark.range(5000).selectExpr(
        "CASE WHEN id < 6 THEN 'few' WHEN id > 9 THEN 'many' END tag", "id DIV 2 n"
    )
    sample = collect_sorted_rows(sample_per_label(df, "tag", "n", 40))
    assert sample[:3] == [("few", 0), ("few", 1), ("few", 2)] and len(sample) == 43
    assert (
        collect_sorted_rows(sample_per_label(df.repartition(5), "tag", "n", 40))
        == sample
    )


def test_finds_connected_components_spanning_multiple_tasks(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 120)
    chain, star = nodes[:40], nodes[40:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    components_df = find_connected_components(
        make_df(spark, "a long, b long", edges), links_per_task=30
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(group)) for group in (chain, star) for node in sorted(group)[1:]
    )
