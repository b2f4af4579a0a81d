"""Near-duplicate detection using SimHash and pivot-based similarity search.

Each distinct fingerprint gets a vector of Hamming distances to about forty reference fingerprints (pivots).
By the triangle inequality, the difference between two vectors in any coordinate is a lower bound on the distance
between their fingerprints. Candidate pairs are pruned with this bound and then verified by exact Hamming
distance, so there are no false negatives.

The distance vectors also provide the bucket keys. The first pivot is zero, and every other pivot sets bits in
only one block of the 64 bits. Fingerprints that match on a block have equal coordinates for its pivots after
subtracting the distance to zero. There are ``max_distance + 3`` blocks, so a similar pair matches on at least
three. It is therefore enough to compare fingerprints within a bucket (the ``cell`` column): those with equal
coordinates on a given combination of three blocks.

Null text or text without words has fingerprint zero and is matched like any other. Exact copies and duplicate
rows share a fingerprint, which is searched once. A group's id is null only if all its ids are null. An empty
corpus yields an empty result, and texts are never truncated. Extra columns are preserved regardless of name,
unless an output column overwrites them.
"""

import random
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from platebook.llm.batches import annotate
from platebook.llm.bloom import BloomFilter
from platebook.llm.columns import document_key, min_document_key, let
from platebook.llm.components import find_connected_components
from platebook.llm.steps import store
from platebook.llm.words import (
    SPACE_BYTE,
    Words,
    group_offsets,
    concat_ranges,
    to_struct_array,
    sum_by_group,
)
from platebook.operators.joins import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 64

_BITS = 64
_SEED = 42
_MATCHING_BLOCKS = 3
_PIVOTS_PER_BLOCK = 8


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` with the bits that are set in over half of a text's XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams joined by a space. A text shorter than ``shingle_words`` is one shingle.
    """
    return annotate(
        docs, partial(_compute_fingerprints, width=shingle_words), "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest id in its connected component)."""
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = store(
        members.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
    )
    return lookup(members, component_ids, "root").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id and preserving all columns."""
    members = _assign_components(docs, shingle_words, max_distance)
    groups = members.groupBy("root").agg(
        min_document_key("key").alias("first"), F.count("*").alias("size")
    )
    groups = store(groups.filter(col("size") > 1).select("root", "first.*"))
    is_canonical = col("key") == struct("doc_id", "text_hash")
    keep_flags = store(
        lookup(members, groups, "root", "inner")
        .select("key", is_canonical.alias("stays"))
        .distinct()
    )
    unique_docs, candidates = BloomFilter.of_keys(keep_flags, col("key")).split(
        docs, document_key()
    )
    deduplicated = (
        candidates.select(document_key().alias("key"), struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(keep_flags.filter(~col("stays")), "key", "left_anti")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs (``low``, ``high``) of distinct ``fingerprint`` values within ``max_distance`` bits.

    Buckets larger than ``max_bucket_size``, as produced by large near-duplicate clusters, are not self-joined.
    Their fingerprints are rebucketed under every point in a Hamming ball of half the distance. A similar pair
    shares its midpoint, and each new bucket is bounded by the size of the ball: 65 for a distance of 2.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4 bits.")
    num_blocks = max_distance + _MATCHING_BLOCKS
    distances = array(
        *(
            _hamming_distance(col("fingerprint"), _signed_long_literal(pivot)).cast(
                "byte"
            )
            for pivot in _generate_pivots(num_blocks)
        )
    )
    distance_vectors = store(
        fingerprints.select("fingerprint").distinct().withColumn("distances", distances)
    )
    bucketed = distance_vectors.withColumn(
        "cell", explode(_bucket_keys(col("distances"), num_blocks))
    )
    bucket_sizes = store(bucketed.groupBy("cell").count().filter(col("count") > 1))
    collisions = store(lookup(bucketed, bucket_sizes, "cell", "inner"))
    skewed = (
        collisions.filter(col("count") > max_bucket_size)
        .select("fingerprint", "distances")
        .distinct()
    )
    rebucketed = skewed.withColumn(
        "step", explode(_hamming_ball((max_distance + 1) // 2))
    ).select(col("fingerprint").bitwiseXOR(col("step")), "fingerprint", "distances")
    candidates = (
        collisions.filter(col("count") <= max_bucket_size)
        .select("cell", "fingerprint", "distances")
        .union(rebucketed)
    )
    lower_bound = array_max(
        zip_with("low_distances", "high_distances", lambda low, high: F.abs(low - high))
    )
    return (
        candidates.toDF("cell", "low", "low_distances")
        # Force a sort-merge join: Spark's size estimate misses the rebucketed rows and could trigger a broadcast.
        .join(candidates.toDF("cell", "high", "high_distances").hint("merge"), "cell")
        .filter((col("low") < col("high")) & (lower_bound <= max_distance))
        .filter(_hamming_distance(col("low"), col("high")) <= max_distance)
        .select("low", "high")
        .distinct()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (smallest fingerprint in its connected component)."""
    keyed_docs = docs.select(document_key().alias("key"), "text")
    fingerprints = store(with_fingerprints(keyed_docs, shingle_words).drop("text"))
    roots = find_connected_components(
        find_similar_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    return store(
        lookup(fingerprints, roots, "fingerprint").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )


def _generate_pivots(num_blocks: int) -> list[int]:
    """Return the zero pivot followed by each block's pivots, each with a random half of the block's bits set."""
    rng = random.Random(_SEED)
    block_bits = [
        range(block, _BITS, num_blocks)
        for block in range(num_blocks)
        for _ in range(_PIVOTS_PER_BLOCK)
    ]
    return [
        0,
        *(
            sum(1 << bit for bit in rng.sample(bits, len(bits) // 2))
            for bits in block_bits
        ),
    ]


def _bucket_keys(distances: Column, num_blocks: int) -> Column:
    """Return one bucket key per combination of blocks, hashing the coordinates that depend only on those blocks."""

    def hash_block(block: Column) -> Column:
        block_distances = F.slice(
            distances, 2 + block * _PIVOTS_PER_BLOCK, _PIVOTS_PER_BLOCK
        )
        return xxhash64(
            block, transform(block_distances, lambda distance: distance - distances[0])
        )

    def hash_combinations(hashes: Column) -> Column:
        block_combinations = combinations(
            [hashes[block] for block in range(num_blocks)], _MATCHING_BLOCKS
        )
        return array(*(xxhash64(*combination) for combination in block_combinations))

    return let(transform(lit(list(range(num_blocks))), hash_block), hash_combinations)


def _hamming_ball(radius: int) -> Column:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_BITS), count)
    )
    return lit(
        np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        ).view(np.int64)
    )


def _signed_long_literal(unsigned: int) -> Column:
    return lit(unsigned - (unsigned >> _BITS - 1 << _BITS)).cast("long")


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = Words.spaced(pc.ascii_lower(texts))
    # Keep exactly one space after each word so that every shingle is a slice of the same buffer.
    keep_mask = words.folded != SPACE_BYTE
    keep_mask[words.ends] = True
    buffer = words.folded[keep_mask].tobytes()
    word_offsets = group_offsets(words.ends - words.starts + 1)
    widths = np.minimum(words.counts, width)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    spans = zip(
        word_offsets[starts].tolist(),
        (word_offsets[starts + np.repeat(widths, shingle_counts)] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans], np.uint64
    )
    fingerprints = np.zeros(len(texts), np.int64)
    shingle_offsets = group_offsets(shingle_counts)
    for bit in range(_BITS):
        votes = sum_by_group(hashes.view(np.int64) >> bit & 1, shingle_offsets)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return to_struct_array(fingerprint=fingerprints)
