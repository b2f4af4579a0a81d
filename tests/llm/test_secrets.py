"""Tests for secret detection. All passwords, tokens and keys in this file are fake."""

import base64
import math
import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.sql.functions import col

from platebook.llm.secrets import _token_p_value, with_secrets
from tests.llm.support import BLANK_TEXTS, make_corpus, collect_checked_records
from tests.support import make_df, get_executed_plan

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
BASE62 = digits + ascii_uppercase + ascii_lowercase


def scan_texts(spark, texts) -> list[list[tuple]]:
    rows = sorted(
        collect_checked_records(
            with_secrets(make_corpus(spark, enumerate(texts))), "secrets"
        ),
        key=lambda row: row["doc_id"],
    )
    return [[tuple(span.values()) for span in row["secrets"]] for row in rows]


def find_matches_brute_force(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_p_value(token: str) -> float:
    values = np.array([BASE62.index(char) for char in token])
    n_pairs = len(token) - 1
    expected = np.bincount(np.arange(62) * 7 // 62) * len(token) / 62
    uniformity_stat = (
        (np.bincount(values * 7 // 62, minlength=7) - expected) ** 2 / expected
    ).sum()
    runs_stat = (2 * np.count_nonzero(np.diff(values >= 31)) - n_pairs) ** 2 / n_pairs
    z_scores = (values - 30.5) / np.arange(62).std()
    half_chi2 = (
        (uniformity_stat + runs_stat + (z_scores[1:] @ z_scores[:-1]) ** 2 / n_pairs)
        / (1 + 0.2 * len(token))
        / 2
    )
    return 1 - math.exp(-half_chi2) * (
        1 + half_chi2 + half_chi2**2 / 2 + half_chi2**3 / 6
    )


def test_patterns_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "toKen",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "𝄞é",
        "x.y",
        "abc123",
    ]
    fragments += ["AKIA", "Q7" * 4, "0123456789ab", "secret=a", "token=token"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        *BLANK_TEXTS,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "f" * 23,
        "f" * 24,
        "f" * 24,
        "secret=12345",
    ]
    texts += ["a" * 300_000, "é token=abcdef " * 20_000]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == [find_matches_brute_force(text) for text in texts]
    assert {span[0] for spans in actual[:300] for span in spans} == set(PATTERNS)


def test_token_p_value_matches_reference(spark):
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices(BASE62, k=length)) for length in (16, 17, 24, 40, 200)
    ]
    p_values = make_df(spark, "token string", zip(tokens)).select(
        "token", _token_p_value(col("token"))
    )
    assert dict(p_values.collect()) == pytest.approx(
        {token: reference_p_value(token) for token in tokens}
    )


def test_detects_random_keys_in_every_encoding(spark):
    rng = random.Random(2)
    alphabets = [
        digits + "ABCDEF",
        ascii_uppercase + "234567",
        digits + ascii_lowercase,
        BASE62,
    ]
    alphabets += [ascii_letters + digits + symbols for symbols in ("+/", "-_")]
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(50)
    ]
    detected = [
        ("random", 6, 46) in spans
        for spans in scan_texts(spark, [f"Use 𝄞 {key}, then." for key in keys])
    ]
    assert np.reshape(detected, (len(alphabets), -1)).mean(axis=1).min() >= 0.94


def test_long_non_random_tokens_are_not_flagged(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft internationalization 4119739545281332",
        "getElementsByClassNameAndAttribute AbstractSingletonProxyFactoryBean",
        "/usr/local/lib/Python3/site-packages Report_2024-01-15_final-version",
        "A1" * 40 + " " + "0000000000000000000001AF " + BASE62,
        base64.b64encode(b"the same plain words, over and over " * 3000).decode(),
    ]
    assert scan_texts(spark, texts) == [[]] * len(texts)


def test_borderline_token_is_not_flagged_among_many_non_random_tokens(spark):
    rng = random.Random(3)
    tokens = ("".join(rng.choices(BASE62, k=20)) for _ in range(1000))
    borderline_token = next(
        token for token in tokens if 0.03 < reference_p_value(token) < 0.05
    )
    assert scan_texts(
        spark, [borderline_token, borderline_token + " someOrdinaryIdentifier" * 9]
    ) == [[("random", 0, 20)], []]


def test_scan_requires_no_ids_shuffle_or_python_udf(spark):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(with_secrets(spark.range(3).selectExpr("string(id) text"))),
    )
    assert scan_texts(spark, []) == []
