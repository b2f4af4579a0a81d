import random
import re

import pytest

from platebook.llm.contamination import drop_contaminated, with_contamination
from tests.llm.support import (
    BLANK_TEXTS,
    make_corpus,
    in_order,
    generate_text,
    collect_checked_records,
    to_sorted_tuples,
)
from tests.support import make_df

ITEM_COLUMNS = "item_id long, text string"


def normalize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words: list[str], width: int) -> set[tuple]:
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def find_contamination_brute_force(text: str | None, items: list[tuple]) -> list[tuple]:
    doc_shingles = {
        width: shingles(normalize_words(text), width) for width in range(1, 6)
    }
    overlaps = []
    for item_id, item_text in set(items):
        if width := min(len(normalize_words(item_text)), 5):
            item_shingles = shingles(normalize_words(item_text), width)
            overlaps.append(
                (item_id, len(item_shingles & doc_shingles[width]) / len(item_shingles))
            )
    return in_order(overlap for overlap in overlaps if overlap[1] >= 0.8)


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        generate_text(rng, num_words) for num_words in (14, 14, 3, 5, 9, 30, 60, 200)
    ]
    return [
        *enumerate([*texts, *BLANK_TEXTS, "?!", texts[5]]),
        (0, texts[0]),
        (None, texts[4]),
    ]


@pytest.fixture(scope="module")
def rows(items) -> list[tuple]:
    rng = random.Random(1)
    texts = [
        *BLANK_TEXTS,
        generate_text(rng, 300),
        f"{generate_text(rng, 40_000)} {items[1][1]}",
    ]
    for _, item_text in items[:8]:
        words = item_text.split()
        scattered = f" {generate_text(rng, 40)} ".join(
            " ".join(shingle) for shingle in sorted(shingles(words, 5))
        )
        variants = [
            item_text,
            ",\n".join(words).upper(),
            " ".join(words[2:]),
            " ".join(words[3:]),
            scattered,
        ]
        texts += [
            f"{generate_text(rng, rng.randrange(90))} {variant}. {generate_text(rng, 20)}"
            for variant in variants
        ]
    return [*enumerate(texts), (5, texts[5]), (None, items[0][1]), (None, "clean")]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 3000], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(spark, items, rows, block_bytes):
    flagged_df = with_contamination(
        make_corpus(spark, rows),
        make_df(spark, ITEM_COLUMNS, items),
        block_bytes=block_bytes,
    )
    actual = [
        (row["doc_id"], to_sorted_tuples(row["leaks"], "item_id", "containment"))
        for row in collect_checked_records(flagged_df, "leaks")
    ]
    assert in_order(actual) == in_order(
        (doc_id, find_contamination_brute_force(text, items)) for doc_id, text in rows
    )
    assert (7, [(0, 0.8)]) in actual and (8, []) in actual


def test_shared_preamble_flags_only_items_meeting_containment_threshold(spark):
    rng = random.Random(2)
    preamble = generate_text(rng, 20)
    items = [
        (item_id, f"{preamble} {generate_text(rng, 1 + item_id % 30)}")
        for item_id in range(300)
    ]
    rows = [
        (doc_id, f"{generate_text(rng, 50)} {text}")
        for doc_id, text in enumerate([items[29][1], preamble, ""] * 3)
    ]
    flagged_df = with_contamination(
        make_corpus(spark, rows), make_df(spark, ITEM_COLUMNS, items)
    )
    actual = {
        row["doc_id"]: to_sorted_tuples(row["leaks"], "item_id", "containment")
        for row in collect_checked_records(flagged_df, "leaks")
    }
    assert actual == {
        doc_id: find_contamination_brute_force(text, items) for doc_id, text in rows
    }
    assert [len(actual[doc_id]) for doc_id in range(3)] == [41, 40, 0]


def test_drop_contaminated_keeps_only_clean_rows(spark):
    rows = [(1, "Well: one, two, three!"), (1, "one two"), (2, None)]
    clean_df = drop_contaminated(
        make_corpus(spark, rows),
        make_df(spark, "item_id string, text string", [("count", "one two three")]),
    )
    assert (
        to_sorted_tuples(collect_checked_records(clean_df), "doc_id", "text")
        == rows[1:]
    )


def test_handles_empty_benchmark_or_corpus(spark, items):
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, "text")]), make_df(spark, ITEM_COLUMNS, [])
        ).count()
        == 1
    )
    assert with_contamination(
        make_corpus(spark, []), make_df(spark, ITEM_COLUMNS, items)
    ).isEmpty()
