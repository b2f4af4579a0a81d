import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from platebook.llm.steps import store
from tests.llm.support import (
    SYLLABLES,
    make_corpus,
    generate_text,
    collect_checked_records,
)
from tests.support import make_df

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(random.Random(9), 20)
FOOTER = "\nAll rights reserved."


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_df(
        spark, "item_id long, text string", [(1, QUESTION), (2, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rng = random.Random(0)
    languages = list(SYLLABLES) * 10
    clean_rows = [
        (doc_id, generate_text(rng, 40_000 if doc_id == 7 else 80, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    clean_rows += [
        (40, generate_text(rng, 80), None),
        (None, generate_text(rng, 80), "aa"),
    ]
    rows = [(doc_id, text + FOOTER, lang) for doc_id, text, lang in clean_rows]
    rows += [
        (50, None, "aa"),
        (51, "", "bb"),
        (52, "12 34", "aa"),
        (53, clean_rows[4][1].upper(), "aa"),
        rows[5],
    ]
    rows += [(54, f"{generate_text(rng, 80)} {QUESTION}", "aa")]
    rows += [(doc_id, f"kaki mumi tuta {doc_id}", "aa") for doc_id in range(60, 72)]
    docs_df = make_corpus(
        spark,
        [(*row, [None, "web"][i % 2], None) for i, row in enumerate(rows)],
        COLUMNS,
    )

    dropped_ids_by_stage = []
    expected_dtypes = docs_df.dtypes
    for _, stage in STAGES[:-1]:
        input_id_counts = Counter(
            row["doc_id"] for row in collect_checked_records(docs_df)
        )
        docs_df = store(stage(spark, docs_df, folder))
        assert docs_df.dtypes == expected_dtypes
        dropped_ids_by_stage.append(
            sorted(
                (
                    input_id_counts
                    - Counter(row["doc_id"] for row in collect_checked_records(docs_df))
                ).elements()
            )
        )
    assert dropped_ids_by_stage == [[50, 51, 52], list(range(61, 72)), [5, 53], [54]]
    retained_by_id = {row["doc_id"]: row for row in collect_checked_records(docs_df)}
    assert [retained_by_id[doc_id]["text"] for doc_id, *_ in clean_rows] == [
        rows[0][1],
        *(text for _, text, _ in clean_rows[1:]),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in retained_by_id.values())

    mixed_rows = collect_checked_records(STAGES[-1][1](spark, docs_df, folder), "epoch")
    assert all(
        row | {"epoch": "own"} == retained_by_id[row["doc_id"]] for row in mixed_rows
    )
    assert set(Counter(row["doc_id"] for row in mixed_rows).values()) == {1, 2}


def test_empty_corpus_passes_through_all_stages(spark, folder):
    docs_df = make_df(spark, COLUMNS, [])
    docs_df.write.parquet(f"{folder}/documents.parquet")
    mixed_df = run(spark, folder)
    assert mixed_df.isEmpty() and mixed_df.columns == [*docs_df.columns, "epoch"]
