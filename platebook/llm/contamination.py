"""Benchmark decontamination: find short test items inside long documents by MinHash containment search.

A document is contaminated by an item if it contains most of the item's shingles. MinHash estimates Jaccard
similarity, which is tiny between a sentence and a book, so items are partitioned by size in powers of two. For
each partition, a document is split into chunks no larger than that partition's items (after Zhu et al.,
"LSH Ensemble", 2016). An item is a candidate if it shares a MinHash value with a chunk. Candidates are verified
by counting their shingles in the whole document.

Regardless of document length or how scattered the shingles are, each permutation detects a match with a
probability of at least half the threshold. With the defaults, the false negative rate is at most five in a million.

Case and punctuation are ignored. An item shorter than a shingle must match in full. Items and documents that are
null or have no words never match. Duplicate items count once, duplicate rows get the same result, and ids may be
null. An empty benchmark produces no matches, and an empty corpus produces an empty result. Texts are never
truncated, and shingles are compared by 64-bit hashes. Extra columns of any name are preserved unless an output
column overwrites them.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    isnull,
    octet_length,
    sort_array,
    struct,
)

from platebook.llm.batches import expand
from platebook.llm.columns import document_key, unique_column_name
from platebook.llm.steps import join_results, store
from platebook.llm.words import (
    Words,
    group_offsets,
    group_indices,
    concat_ranges,
    positions_in_group,
    splitmix64,
    sum_by_group,
)
from platebook.operators.numbering import with_running_total

THRESHOLD = 0.8
SHINGLE_WORDS = 5

_BYTES_PER_MINHASH = 24


def with_contamination(
    docs: DataFrame, items: DataFrame, **search_options
) -> DataFrame:
    """Add ``leaks``: the ``containment`` and ``item_id`` of each matching item, highest containment first.

    ``items`` must have ``item_id`` and ``text`` columns. See ``find_contamination`` for the other arguments.
    """
    leaks_col = unique_column_name(docs, "found")
    flagged = join_results(
        docs,
        document_key(),
        find_contamination(docs, items, **search_options),
        leaks_col,
    )
    return flagged.withColumn("leaks", coalesce(leaks_col, array())).drop(leaks_col)


def drop_contaminated(docs: DataFrame, items: DataFrame, **search_options) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all columns."""
    leaks_col = unique_column_name(docs, "found")
    return (
        join_results(
            docs,
            document_key(),
            find_contamination(docs, items, **search_options),
            leaks_col,
        )
        .where(isnull(leaks_col))
        .drop(leaks_col)
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    permutations: int = 24,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``key`` and ``leaks`` for each document that contains at least ``threshold`` of an item's shingles.

    Tasks receive the index for one block of items at a time: ``block_bytes`` of texts and signatures, plus at
    most one extra item. A larger benchmark requires one pass over the documents per block.
    """
    texts = docs.select(document_key().alias("key"), "text")
    sized_items = items.select("item_id", "text").dropna(subset="text").distinct()
    sized_items = sized_items.withColumn(
        "bytes", octet_length("text") + _BYTES_PER_MINHASH * permutations
    )
    items_with_offsets = with_running_total(
        sized_items, ["item_id", "text"], "bytes", "end"
    )
    block_id = floor((col("end") - 1) / block_bytes)
    schema = f"key struct<doc_id long, text_hash long>, containment double, item_id {sized_items.dtypes[0][1]}"
    block_matches = []
    for block_index in range(
        1 + (items_with_offsets.agg(F.max(block_id)).first()[0] or 0)
    ):
        block_items = items_with_offsets.where(block_id == block_index).toArrow()
        search_batch = partial(
            _find_batch_contamination,
            _build_indexes(block_items, shingle_words, permutations),
            block_items["item_id"],
            threshold,
        )
        block_matches.append(store(expand(texts, search_batch, schema)))
    sorted_matches = sort_array(
        collect_set(struct("containment", "item_id")), asc=False
    )
    return store(
        reduce(DataFrame.union, block_matches)
        .groupBy("key")
        .agg(sorted_matches.alias("leaks"))
    )


class _MinHashIndex:
    """Index of the shingles and MinHash signatures of items whose shingles have ``width`` words."""

    def __init__(
        self, texts: pa.Array, rows: np.ndarray, width: int, permutations: int
    ):
        self.rows, self.width = rows, width
        self.multipliers = (
            splitmix64(np.arange(1, permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        shingles, counts = Words.plain(texts.take(rows)).windows(width)
        item_shingles = pd.DataFrame(
            {"item": group_indices(counts), "shingle": shingles}
        ).drop_duplicates()
        sizes = np.bincount(item_shingles["item"])
        self.bounds = group_offsets(sizes)
        self.shingles, self.vocabulary = item_shingles["shingle"].factorize()
        partitions = np.log2(sizes).astype(np.int64)
        self.partitions = np.unique(partitions)
        keys = [
            _index_keys(
                partitions, permutation, np.minimum.reduceat(hashes, self.bounds[:-1])
            )
            for permutation, hashes in enumerate(
                self._permuted(item_shingles["shingle"].to_numpy())
            )
        ]
        postings = pd.Series(
            np.tile(np.arange(len(rows)), permutations), np.concatenate(keys)
        ).sort_index()
        keys, counts = np.unique(postings.index, return_counts=True)
        self.keys = pd.Index(keys)
        self.holders = postings.to_numpy()
        self.holder_bounds = group_offsets(counts)

    def search(
        self, words: Words, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the text index, item row and containment of each match at or above ``threshold``.

        A phrase shared by many items makes them all candidates, so candidates are verified in one batch per text.
        This needs no more memory than the index itself.
        """
        shingles, counts = words.windows(self.width)
        # Out-of-vocabulary shingles get index -1, which maps to the extra flag at the end.
        offsets = group_offsets(counts)
        is_present = np.zeros(len(self.vocabulary) + 1, bool)
        for text_index, key_indices in self._collisions(shingles, counts).groupby(
            "text"
        )["key"]:
            candidates = pd.unique(
                _take_groups(self.holders, self.holder_bounds, key_indices.unique())[0]
            )
            candidate_shingles, sizes = _take_groups(
                self.shingles, self.bounds, candidates
            )
            text_shingles = self.vocabulary.get_indexer(
                shingles[offsets[text_index] : offsets[text_index + 1]]
            )
            is_present[text_shingles] = True
            containment = (
                sum_by_group(is_present[candidate_shingles], group_offsets(sizes))
                / sizes
            )
            is_present[text_shingles] = False
            yield from (
                (text_index, self.rows[candidates[i]], containment[i])
                for i in np.flatnonzero(containment >= threshold)
            )

    def _collisions(self, shingles: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        """Return the ``text`` and ``key`` positions of each MinHash collision between a chunk and the index."""
        chunk_layouts, collisions = [], []
        for partition in self.partitions:
            chunk_counts = -(-counts >> partition)
            text_indices = group_indices(chunk_counts)
            chunk_layouts.append(
                (
                    partition,
                    text_indices,
                    group_offsets(counts)[text_indices]
                    + (positions_in_group(chunk_counts) << partition),
                )
            )
        for permutation, hashes in enumerate(self._permuted(shingles)):
            for partition, text_indices, starts in chunk_layouts:
                key_indices = self.keys.get_indexer(
                    _index_keys(
                        partition, permutation, np.minimum.reduceat(hashes, starts)
                    )
                )
                matched = np.flatnonzero(key_indices >= 0)
                collisions.append(
                    np.column_stack([text_indices[matched], key_indices[matched]])
                )
        return pd.DataFrame(np.concatenate(collisions), columns=["text", "key"])

    def _permuted(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        return (high_bits * multiplier for multiplier in self.multipliers)


def _index_keys(
    partition: np.ndarray, permutation: int, minhashes: np.ndarray
) -> np.ndarray:
    return minhashes + ((permutation << 40) + (partition << 32))


def _take_groups(
    values: np.ndarray, offsets: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the groups in ``group_ids``, and the size of each group."""
    sizes = offsets[group_ids + 1] - offsets[group_ids]
    return values[concat_ranges(offsets[group_ids], sizes)], sizes


def _build_indexes(
    items: pa.Table, shingle_words: int, permutations: int
) -> list[_MinHashIndex]:
    texts = items["text"].combine_chunks()
    widths = np.minimum(Words.plain(texts).counts, shingle_words)
    return [
        _MinHashIndex(texts, np.flatnonzero(widths == width), width, permutations)
        for width in set(widths) - {0}
    ]


def _find_batch_contamination(
    indexes: list[_MinHashIndex],
    item_ids: pa.ChunkedArray,
    threshold: float,
    docs: pa.RecordBatch,
) -> dict:
    words = Words.plain(docs["text"])
    matches = [match for index in indexes for match in index.search(words, threshold)]
    text_indices, item_indices, containment = np.array(matches).reshape(-1, 3).T
    return {
        "key": docs["key"].take(text_indices.astype(np.int64)),
        "containment": containment,
        "item_id": item_ids.take(item_indices.astype(np.int64)).combine_chunks(),
    }
