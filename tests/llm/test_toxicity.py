import math
import random

import pytest

from platebook.llm.toxicity import train_sentence_model, with_toxicity
from tests.llm.support import (
    BLANK_TEXTS,
    make_corpus,
    generate_text,
    collect_checked_records,
)
from tests.support import make_df

# These insults are made up for the test.
INSULTS = ["grox", "blörfhead", "blörfface", "zzyth"]
LABEL_COLUMNS = "doc_id long, toxic int"


def generate_document(
    rng: random.Random, insult: str | None, n_sentences: int = 8
) -> str:
    sentences = [generate_text(rng, 6) for _ in range(n_sentences)]
    if insult:
        sentences[rng.randrange(n_sentences)] += f" {insult}"
    return ". ".join(sentences)


def score_texts(spark, model, texts, **kwargs) -> list[dict]:
    rows = collect_checked_records(
        with_toxicity(make_corpus(spark, enumerate(texts)), model, **kwargs), "score"
    )
    return sorted(rows, key=lambda row: row["doc_id"])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [
        rng.choice(INSULTS) if doc_id % 5 == 0 else None for doc_id in range(400)
    ]
    rows = [
        (doc_id, generate_document(rng, insult))
        for doc_id, insult in enumerate(insults)
    ]
    rows += [rows[0]] * 30 + [(None, "nameless"), *enumerate(BLANK_TEXTS, 500)]
    labels = [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)]
    labels += [(0, 0), (1, None), (None, 1), (500, 1), (501, 0), (999, 1)]
    return train_sentence_model(
        make_corpus(spark, rows),
        make_df(spark, LABEL_COLUMNS, labels),
        examples_per_label=200,
    )


def test_classifies_unseen_documents_of_any_length(spark, model):
    rng = random.Random(1)
    cases = [
        (insult, n_sentences)
        for insult in (None, None, *INSULTS, "BLÖRFNOSE")
        for n_sentences in (1, 8, 200)
    ]
    rows = score_texts(spark, model, [generate_document(rng, *case) for case in cases])
    assert [row["predicted"] for row in rows] == [
        int(bool(insult)) for insult, _ in cases
    ]


def test_returns_spans_of_toxic_sentences(spark, model):
    short_text = "İ 𝄞 é ẞ kaki. Mumi «grox» 3.5 tuta!  Nani?\nZzyth\nkuku"
    long_text = f"{generate_document(random.Random(2), None, 20_000)}. Final grox."
    rows = score_texts(spark, model, [short_text, long_text, short_text])
    actual = [
        [row["text"][span["start"] : span["end"]] for span in row["offending"]]
        for row in rows
    ]
    assert actual == [
        ["Mumi «grox» 3.5 tuta", "Zzyth"],
        ["Final grox"],
        ["Mumi «grox» 3.5 tuta", "Zzyth"],
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = score_texts(spark, model, ["Kaki mumi. Grox tuta. Nani."], threshold=0)
    assert len(row["offending"]) == 3
    assert 1 - row["score"] == pytest.approx(
        math.prod(1 - span["score"] for span in row["offending"])
    )


def test_text_without_words_scores_zero_and_is_flagged_only_at_zero_threshold(
    spark, model
):
    for threshold, predicted in ((0.3, 0), (0, 1)):
        rows = score_texts(spark, model, [*BLANK_TEXTS, "..."], threshold=threshold)
        assert [(row["score"], row["predicted"], row["offending"]) for row in rows] == [
            (0, predicted, [])
        ] * 4


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_scores_are_constant_when_trained_on_fewer_than_two_classes(
    spark, labels, predicted
):
    model = train_sentence_model(
        make_corpus(spark, [(1, "grox")]), make_df(spark, LABEL_COLUMNS, labels)
    )
    first, second = score_texts(spark, model, ["grox", "kaki"])
    assert first["score"] == second["score"] and first["predicted"] == predicted
    assert score_texts(spark, model, []) == []
