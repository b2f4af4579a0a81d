import random
from dataclasses import replace
from itertools import combinations

import pytest

from platebook.llm.language import (
    _build_codewords,
    drop_ambiguous_language,
    train_language_classifier,
    with_language,
)
from tests.llm.support import (
    SYLLABLES,
    BLANK_TEXTS,
    make_corpus,
    generate_text,
    collect_checked_records,
    to_sorted_tuples,
)

COLUMNS = "doc_id long, text string, lang string"


def predict_languages(spark, classifier, texts) -> list[tuple]:
    rows = collect_checked_records(
        with_language(make_corpus(spark, enumerate(texts)), classifier),
        "score",
        "ambiguous",
    )
    return [
        (row["lang_pred"], row["score"], row["ambiguous"])
        for row in sorted(rows, key=lambda row: row["doc_id"])
    ]


@pytest.fixture(scope="module")
def code(spark):
    rng = random.Random(0)
    rows = [
        (None, generate_text(rng, 60, lang), lang)
        for lang in [*SYLLABLES, "aa", "aa"]
        for _ in range(20)
    ]
    rows += [rows[0]] * 50 + [
        (1, "no label", None),
        *((2, text, "ee") for text in [*BLANK_TEXTS, "42"]),
    ]
    return train_language_classifier(
        make_corpus(spark, rows, COLUMNS), examples_per_language=15
    )


def test_classifies_unseen_short_long_and_uppercase_texts(spark, code):
    rng = random.Random(1)
    cases = [
        (lang, generate_text(rng, num_words, lang))
        for lang in SYLLABLES
        for num_words in (3, 5, 20, 30_000)
    ]
    cases += [
        (lang, "!! ".join(generate_text(rng, 20, lang).upper().split()))
        for lang in SYLLABLES
    ]
    predictions = predict_languages(spark, code, [text for _, text in cases])
    assert code.languages == list(SYLLABLES)
    assert [(lang_pred, ambiguous) for lang_pred, _, ambiguous in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.9 < score <= 1 for _, score, _ in predictions)


def test_text_without_letters_is_undetermined(spark, code):
    assert (
        predict_languages(spark, code, [*BLANK_TEXTS, "12 + 3 = 15 € …"])
        == [("und", 0, True)] * 4
    )


def test_corrects_errors_from_one_inverted_binary_classifier(spark, code):
    weights = code.weights.copy()
    weights[2] *= -1
    texts = [generate_text(random.Random(2), 30, lang) for lang in SYLLABLES]
    assert [
        lang_pred
        for lang_pred, *_ in predict_languages(
            spark, replace(code, weights=weights), texts
        )
    ] == list(SYLLABLES)


def test_tie_resolves_to_first_language_and_is_flagged_ambiguous(spark, code):
    assert predict_languages(
        spark, replace(code, weights=code.weights * 0), ["any"]
    ) == [("aa", pytest.approx(0.25), True)]


def test_drops_only_evenly_mixed_and_blank_texts(spark, code):
    rng = random.Random(3)
    mixed_rows = [
        (
            percent,
            f"{generate_text(rng, 4 * percent)} {generate_text(rng, 400 - 4 * percent, 'cc')}",
        )
        for percent in range(101)
    ]
    rows = [*mixed_rows, mixed_rows[0], (200, None), (None, "kaki")]
    retained_ids = [
        doc_id
        for (doc_id,) in to_sorted_tuples(
            collect_checked_records(
                drop_ambiguous_language(make_corpus(spark, rows), code)
            ),
            "doc_id",
        )
    ]
    dropped_ids = set(range(101)) - set(retained_ids)
    assert dropped_ids and dropped_ids < set(range(40, 70))
    assert (
        retained_ids.count(0),
        retained_ids.count(200),
        retained_ids.count(None),
    ) == (2, 0, 1)


@pytest.mark.parametrize(
    ("languages", "least_distance"), [(2, 1), (4, 4), (6, 16), (7, 14), (100, 7)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, least_distance
):
    codewords = _build_codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        >= least_distance
    )
    assert (abs(codewords.sum(axis=0)) < languages).all()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, True)), ([(1, "kaki", "aa")], ("aa", 1, False))],
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    classifier = train_language_classifier(make_corpus(spark, rows, COLUMNS))
    assert predict_languages(spark, classifier, ["word", None]) == [
        expected,
        ("und", 0, True),
    ]
    assert predict_languages(spark, classifier, []) == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_classifier(
            make_corpus(spark, [(1, "word", lang) for lang in "xyz"], COLUMNS),
            max_languages=2,
        )
