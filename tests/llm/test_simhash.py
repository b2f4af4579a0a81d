import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from platebook.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    BLANK_TEXTS,
    make_corpus,
    in_order,
    lower_ascii,
    generate_text,
    collect_checked_records,
    to_sorted_tuples,
    split_words,
)
from tests.support import make_df, collect_sorted_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.fixture(scope="module")
def groups() -> list[list[tuple]]:
    """Build near-duplicate groups of (id, text, fingerprint) rows by brute force, each sorted by ID, nulls last."""
    rng = random.Random(0)
    texts = [
        *BLANK_TEXTS,
        "One",
        "one",
        "É",
        "é",
        "a b",
        "A \n B",
        "a b c d",
        generate_text(rng, 30_000),
    ]
    for _ in range(3):
        words = generate_text(rng, 500).split()
        for _ in range(12):
            words[rng.randrange(500)] = "changed"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    rows += [rows[10], rows[10], rows[20], (None, "ONE"), (None, "all alone")]
    groups = []
    for row in ((*row, fingerprint(row[1])) for row in rows):
        connected = [
            group
            for group in groups
            if any(hamming_distance(row[2], member[2]) <= 2 for member in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            sum(connected, [row])
        ]
    assert any(
        hamming_distance(left[2], right[2]) > 2
        for group in groups
        for left, right in combinations(group, 2)
    )
    return [sorted(group, key=lambda row: (row[0] is None, row[0])) for group in groups]


def test_groups_match_brute_force(spark, groups):
    result_df = find_near_duplicate_groups(
        make_corpus(spark, [row[:2] for group in groups for row in group])
    )
    assert in_order(collect_sorted_rows(result_df)) == in_order(
        (row[0], row[2], group[0][0]) for group in groups for row in group
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplication_keeps_one_full_row_per_group(spark, groups):
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, [row[:2] for group in groups for row in group])
    )
    assert to_sorted_tuples(
        collect_checked_records(deduplicated_df), "doc_id", "text"
    ) == in_order(group[0][:2] for group in groups)


@pytest.mark.parametrize(
    ("max_distance", "cell_limit"), [(1, 4), (2, 4), (2, 10**6), (3, 20)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_splitting(
    spark, max_distance, cell_limit
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(400)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    pairs = find_similar_pairs(
        make_df(spark, "fingerprint long", zip(fingerprints * 2)),
        max_distance,
        cell_limit,
    )
    assert collect_sorted_rows(pairs) == [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    """60,000 fingerprints differ in only two blocks, so they share a bucket with nearly two billion candidate pairs."""
    varying_bits = np.array([bit for bit in range(63) if bit % 5 < 2])
    fingerprints = np.unique(
        (
            np.random.default_rng(0).integers(0, 2, (60_000, len(varying_bits)))
            << varying_bits
        ).sum(axis=1)
    )
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in (1, 2)
        for bits in combinations(varying_bits, count)
    ]
    expected = (
        sum(
            np.isin(fingerprints ^ mask, fingerprints, assume_unique=True).sum()
            for mask in flip_masks
        )
        // 2
    )
    assert (
        find_similar_pairs(
            make_df(spark, "fingerprint long", zip(fingerprints.tolist()))
        ).count()
        == expected
    )


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()
