import re
from collections import defaultdict
from hashlib import sha256

import pytest

from platebook.llm.exact import find_duplicate_groups, drop_exact_duplicates
from tests.llm.support import (
    BLANK_TEXTS,
    make_corpus,
    in_order,
    collect_checked_records,
    to_sorted_tuples,
    split_words,
)
from tests.support import get_executed_plan, collect_sorted_rows

LONG_TEXT = "many words " * 100_000
ROWS = [
    *enumerate(
        [
            *BLANK_TEXTS,
            "a b",
            "ab",
            "a\tb",
            "A b",
            "a b",
            "𝄞 é",
            "𝄞é  ",
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT + " ",
        ]
    ),
    *[(20, "again")] * 3,
    (None, "nameless"),
    (21, "nameless"),
    (None, "alone"),
    *((doc_id, f"text {doc_id % 150}") for doc_id in range(100, 300)),
]


def group_duplicates_brute_force() -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[sha256("".join(split_words(text)).encode()).hexdigest()].append(
            (doc_id, text)
        )
    return groups


@pytest.mark.parametrize("filter_words", [1, 1000], ids=["full filter", "roomy filter"])
def test_duplicate_groups_match_brute_force(spark, filter_words):
    expected = [
        (doc_id, rows[0][0], len(rows), rank == 0, digest)
        for digest, rows in group_duplicates_brute_force().items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert in_order(
        collect_sorted_rows(
            find_duplicate_groups(make_corpus(spark, ROWS), filter_words)
        )
    ) == in_order(expected)


def test_keeps_one_full_row_per_duplicate_group_without_python_udfs(spark):
    deduplicated_df = drop_exact_duplicates(make_corpus(spark, ROWS))
    expected = in_order(rows[0] for rows in group_duplicates_brute_force().values())
    assert (
        to_sorted_tuples(collect_checked_records(deduplicated_df), "doc_id", "text")
        == expected
    )
    assert not re.search("Python|Arrow", get_executed_plan(deduplicated_df))


def test_handles_empty_corpus(spark):
    assert (
        find_duplicate_groups(make_corpus(spark, [])).isEmpty()
        and drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
    )
