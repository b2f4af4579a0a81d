"""Substring deduplication: remove passages that already appear in an earlier document.

Every sliding window of a fixed number of words gets a Rabin-Karp hash. Spark groups by hash, and a window is a
repeat if it also occurs in a document with a smaller id. Repeats are joined back to their documents, where
overlapping or adjacent ones are merged into maximal intervals. Repeats are detected on the original input, not on
the text left after removal.

Text that is null, empty, shorter than a window or only repeats itself is unchanged. Rows with the same id are
not deduplicated against each other, and rows with a null id are excluded from matching. An empty corpus yields
an empty result, and texts are never truncated. Extra columns are preserved regardless of name, unless an output
column overwrites them.

Windows are compared by a 64-bit hash and assigned to shards by a second, independent hash. The false positive
probability therefore depends on shard size rather than corpus size: with a hundred million windows per shuffle
partition, it is below one in a hundred billion.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    flatten,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from platebook.llm.batches import annotate, expand
from platebook.llm.columns import SPACE, WORD, let, unique_column_name
from platebook.llm.steps import join_results, store
from platebook.llm.words import (
    Words,
    to_list_array,
    group_indices,
    positions_in_group,
    to_struct_array,
    splitmix64,
)
from platebook.operators.partitions import get_task_count

WINDOW_WORDS = 50

_SHARD_SCHEMA = "shard int, known boolean, hash array<long>, doc_id array<long>"
_REMOVED_SCHEMA = "removed array<struct<start int, end int>>, n_removed long"
_CHUNK_BYTES = 4 << 20


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages from ``text``, preserving the leading whitespace of each remaining word.

    Adds ``removed`` (word intervals with ``start`` and exclusive ``end``) and ``n_removed`` (total words removed).
    """
    repeats_col = unique_column_name(docs, "repeats")
    text = col("text")
    joined = join_results(
        docs,
        col("doc_id").cast("long"),
        store(_find_repeated_windows(docs, window)),
        repeats_col,
    )
    has_repeats = isnotnull(repeats_col)
    return (
        annotate(
            joined,
            partial(_merge_repeat_intervals, window),
            _REMOVED_SCHEMA,
            when(has_repeats, text),
            col(repeats_col),
        )
        .withColumn(
            "text",
            when(has_repeats, _remove_intervals(text, col("removed"))).otherwise(text),
        )
        .drop(repeats_col)
    )


def _find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each ``doc_id`` that has repeated windows, with the ``hashes`` of those windows."""
    shards = get_task_count(docs.sparkSession)
    valid_docs = docs.select(col("doc_id").cast("long"), "text").dropna()
    packed_windows = expand(
        valid_docs,
        partial(_pack_windows_by_shard, window=window, shards=shards),
        _SHARD_SCHEMA,
        _CHUNK_BYTES,
    )
    # Equal hashes are co-located in the same shard, so grouping them needs no extra shuffle.
    min_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "known", "shard"))
    return (
        packed_windows.repartitionById(shards, "shard")
        .select("shard", "known", inline(arrays_zip("hash", "doc_id")))
        .withColumn("first_holder", min_doc_id)
        .where(col("known") | (col("doc_id") > col("first_holder")))
        .groupBy("doc_id")
        .agg(collect_set("hash").alias("hashes"))
    )


def _pack_windows_by_shard(docs: pa.RecordBatch, window: int, shards: int) -> dict:
    """Pack the distinct windows of each document in a batch into per-shard arrays to reduce row overhead.

    A window found in an earlier document of the batch is a ``known`` repeat. It is partitioned by document id
    instead of hash to avoid skew, so a very common passage reaches its shard only once per batch.
    """
    hashes, shard_hashes, window_counts = _hashed_twice(docs["text"], window)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), window_counts)
    is_first = ~_window_document_keys(hashes, doc_ids).duplicated()
    hashes = hashes[is_first]
    shard_hashes = shard_hashes[is_first]
    doc_ids = doc_ids[is_first]
    group_ids, unique_hashes = pd.factorize(hashes)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    is_known_repeat = doc_ids > min_doc_ids[group_ids]
    shard_ids = (
        splitmix64(np.where(is_known_repeat, doc_ids.view(np.uint64), shard_hashes))
        % shards
    )
    bucket_ids = (2 * shard_ids + is_known_repeat).astype(
        np.min_scalar_type(2 * shards)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    return {
        "shard": (nonempty_buckets // 2).astype(np.int32),
        "known": nonempty_buckets % 2 == 1,
        "hash": to_list_array(
            bucket_sizes[nonempty_buckets], hashes.view(np.int64)[order]
        ),
        "doc_id": to_list_array(bucket_sizes[nonempty_buckets], doc_ids[order]),
    }


def _hashed_twice(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two independent hashes per window and the number of windows in each text."""
    words = Words.spaced(texts)
    word_hashes = words.hashes()
    return words.windows(window, word_hashes)[0], *words.windows(
        window, splitmix64(word_hashes)
    )


def _merge_repeat_intervals(
    window: int, texts: pa.Array, repeats: pa.Array
) -> pa.Array:
    """Merge each text's repeated windows into maximal word intervals."""
    hashes, window_counts = Words.spaced(texts).windows(window)
    repeat_counts = pc.list_value_length(repeats).fill_null(0).to_numpy()
    is_repeat = _window_document_keys(hashes, group_indices(window_counts)).isin(
        _window_document_keys(
            repeats.flatten().to_numpy(), group_indices(repeat_counts)
        )
    )
    text_indices = group_indices(window_counts)[is_repeat]
    start = positions_in_group(window_counts)[is_repeat].astype(np.int32)
    is_new_interval = (np.diff(text_indices, prepend=-1) > 0) | (
        np.diff(start, prepend=0) > window
    )
    text_indices, start, end = (
        text_indices[is_new_interval],
        start[is_new_interval],
        start[np.roll(is_new_interval, -1)] + window,
    )
    removed = to_list_array(
        np.bincount(text_indices, minlength=len(texts)),
        to_struct_array(start=start, end=end),
    )
    return to_struct_array(
        removed=removed,
        n_removed=np.bincount(text_indices, end - start, len(texts)).astype(np.int64),
    )


def _window_document_keys(hashes: np.ndarray, doc_ids: np.ndarray) -> pd.Index:
    """Build a composite key for each (window hash, document) pair."""
    return pd.Index(hashes.view(np.uint64) + splitmix64(doc_ids.view(np.uint64)))


def _remove_intervals(text: Column, intervals: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(intervals["end"], 0)
        ends = array_append(intervals["start"], size(words))
        remaining_slices = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(remaining_slices), "")

    return let(
        regexp_extract_all(text, lit(rf"\G{SPACE}*+{WORD}"), 0), join_remaining_words
    )
