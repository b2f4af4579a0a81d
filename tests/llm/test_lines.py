import math
import random
import re
from collections import Counter, defaultdict

import pytest

from platebook.llm.lines import remove_recurring_lines
from tests.llm.support import (
    BLANK_TEXTS,
    make_corpus,
    in_order,
    generate_text,
    collect_checked_records,
    to_sorted_tuples,
    split_words,
)


def run_line_dedup(spark, rows, **options) -> list[tuple]:
    result_df = remove_recurring_lines(make_corpus(spark, rows), **options)
    return to_sorted_tuples(
        collect_checked_records(result_df, "removed_lines"),
        "doc_id",
        "text",
        "removed_lines",
    )


def normalize_line(line: str) -> tuple[str, ...]:
    masked = tuple(
        " " if re.search("[0-9]", word) else word for word in split_words(line)
    )
    return masked if set(masked) != {" "} else tuple(split_words(line))


def dedup_lines_brute_force(rows: list[tuple], min_documents: int) -> list[tuple]:
    def get_fields(tokens):
        return [(len(tokens), tokens[:2], *field) for field in enumerate(tokens)]

    def extract_template(tokens):
        min_fields = min(len(tokens), max(math.ceil(0.6 * len(tokens)), 3))
        kth_highest_support = sorted(
            support_counts[field] for field in get_fields(tokens)
        )[-min_fields]
        min_support = max(min_documents, kth_highest_support // 2 + 1)
        return tuple(
            field
            for field in get_fields(tokens)
            if support_counts[field] >= min_support
            or kth_highest_support < min_documents
        )

    doc_lines = {
        (text, normalize_line(line))
        for _, text in rows
        for line in text.split("\n")
        if normalize_line(line)
    }
    support_counts = Counter(
        field for _, tokens in doc_lines for field in get_fields(tokens)
    )
    texts_by_template, result = defaultdict(set), []
    for text, tokens in doc_lines:
        texts_by_template[extract_template(tokens)].add(text)
    for doc_id, text in rows:
        normalized_lines = [normalize_line(line) for line in text.split("\n")]
        removed_indices = [
            i
            for i, tokens in enumerate(normalized_lines)
            if tokens
            and len(texts_by_template[extract_template(tokens)]) >= min_documents
        ]
        result.append(
            (
                doc_id,
                "\n".join(
                    line
                    for i, line in enumerate(text.split("\n"))
                    if i not in removed_indices
                ),
                removed_indices,
            )
        )
    return in_order(result)


def test_removes_boilerplate_with_variable_fields_and_preserves_other_lines(spark):
    rng = random.Random(0)
    rows, expected = [], []
    for doc_id in [*range(12), None]:
        body = generate_text(rng, 50_000 if doc_id == 3 else 12)
        numeric_line = f"{rng.random()} {rng.random()}"
        byline = f"Posted by {generate_text(rng, 1)} on  {rng.choice(['Monday', 'Friday'])} at 9:{doc_id}\r"
        retained_lines = [body, "", f"Posted by {generate_text(rng, 5)}", numeric_line]
        rows.append(
            (
                doc_id,
                "\n".join([byline, *retained_lines, "All rights reserved.", "404"]),
            )
        )
        expected.append((doc_id, "\n".join(retained_lines), [0, 5, 6]))
    rows += [rows[0], (20, " All rights reserved.")]
    expected += [expected[0], (20, "", [0])]
    unchanged_rows = [
        *enumerate([*BLANK_TEXTS, "echo\n" * 30, *["one text\nmany copies"] * 15], 30)
    ]
    assert run_line_dedup(spark, rows + unchanged_rows) == in_order(
        expected + [(*row, []) for row in unchanged_rows]
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_brute_force_when_many_lines_share_a_prefix(spark):
    rng = random.Random(1)

    def generate_line():
        return " ".join(
            rng.choices([*"abcdefgh", "7", "x9"], [40, 9, *[2] * 8], k=rng.randrange(8))
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6))) for doc_id in range(150)
    ]
    assert run_line_dedup(spark, rows, min_documents=4) == dedup_lines_brute_force(
        rows, 4
    )


def test_keep_first_retains_template_in_first_document(spark):
    rows = [(None, "Page 1 of 9"), (8, "Page 2 of 9\nend"), (5, "Page 3 of 9")]
    expected = [(5, "Page 3 of 9", []), (8, "end", [0]), (None, "", [0])]
    assert run_line_dedup(spark, rows, min_documents=3, keep_first=True) == expected


def test_handles_empty_corpus(spark):
    assert run_line_dedup(spark, []) == []
