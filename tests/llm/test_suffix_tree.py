import math
import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from platebook.llm import suffix_tree
from platebook.llm.batches import expand
from platebook.llm.suffix_tree import score_texts, train_suffix_tree
from platebook.sources.scratch import get_scratch_dir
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
from tests.support import make_df

END_TOKEN = " "


def tokenize(text: str | None) -> tuple[str, ...]:
    return (*split_words(lower_ascii(text)), END_TOKEN)


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model that scores one token at a time."""

    def __init__(self, texts: list[str | None], depth: int, min_count: int):
        sequences = [tokenize(text) for text in texts]
        self.counts = Counter(
            tokens[i : i + size]
            for tokens in sequences
            for size in range(1, depth + 2)
            for i in range(len(tokens) - size + 1)
        )
        self.total = sum(map(len, sequences))
        self.vocabulary = {token for tokens in sequences for token in tokens}
        self.listed = defaultdict(dict)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.listed[ngram[:-1]][ngram[-1]] = (count - 0.75) / self.counts[
                    ngram[:-1]
                ]
        self.backoff = {
            context: (1 - sum(token_probs.values()))
            / (1 - sum(self.chance(context[1:], token) for token in token_probs))
            for context, token_probs in self.listed.items()
        }
        self.kept = {
            context[i:]
            for context in self.listed
            if self.diverges(context)
            for i in range(len(context))
        }

    def chance(self, context: tuple, token: str) -> float:
        if not context:
            return (self.counts[token,] + 1) / (self.total + len(self.vocabulary) + 1)
        return self.listed[context].get(token) or self.backoff[context] * self.chance(
            context[1:], token
        )

    def diverges(self, context: tuple) -> bool:
        prob_pairs = [
            (self.chance(context, token), self.chance(context[1:], token))
            for token in (*self.vocabulary, "new")
        ]
        assert sum(prob for prob, _ in prob_pairs) == pytest.approx(1)
        kl_divergence = sum(
            prob * math.log(prob / suffix_prob) for prob, suffix_prob in prob_pairs
        )
        return self.counts[context] * kl_divergence > 0.5 * math.log(self.total) * len(
            self.listed[context]
        )

    def score(self, text: str | None, depth: int) -> float:
        tokens, log_prob = tokenize(text), 0.0
        for i, token in enumerate(tokens):
            suffixes = (tokens[start:i] for start in range(max(i - depth, 0), i))
            log_prob += math.log10(
                self.chance(
                    next((suffix for suffix in suffixes if suffix in self.kept), ()),
                    token,
                )
            )
        return log_prob


@pytest.mark.usefixtures("without_broadcasts")
def test_scores_match_reference(spark):
    rng = random.Random(0)

    def make_text(n_phrases):
        return " ".join(
            rng.choice(["a b c X", "d b c y", "e", "f", "É", generate_text(rng, 1)])
            for _ in range(n_phrases)
        )

    train_texts = [
        *(make_text(rng.randrange(30)) for _ in range(60)),
        *BLANK_TEXTS,
        *["said again"] * 3,
    ]
    reference = ReferenceSuffixTree(train_texts, depth=3, min_count=3)
    assert {("a", "b", "c"), ("b", "c")} <= reference.kept and len(
        reference.kept
    ) < len(reference.listed) / 2

    tree = train_suffix_tree(make_corpus(spark, enumerate(train_texts)))
    rows = [
        *enumerate([*train_texts, "a b c y", "é", make_text(20_000)]),
        (0, train_texts[0]),
        (None, "unheard of"),
    ]
    scored = collect_checked_records(
        score_texts(make_corpus(spark, rows), tree), "score", "n_tokens"
    )
    assert tree.train_tokens == reference.total
    assert to_sorted_tuples(scored, "doc_id") == in_order(row[:1] for row in rows)
    for row in scored:
        text = dict(rows)[row["doc_id"]]
        assert row["n_tokens"] == len(tokenize(text))
        assert row["n_known"] == sum(
            token in reference.vocabulary for token in tokenize(text)
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (reference.score(text, 0), reference.score(text, 3))
        )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("min_share", "filter_words"), [(0.02, 1000), (1.0, 1)])
def test_scores_include_contexts_too_rare_to_broadcast(
    spark, monkeypatch, min_share, filter_words
):
    monkeypatch.setattr(
        "platebook.llm.suffix_tree.MAX_WORDS", filter_words, raising=False
    )
    rng = random.Random(1)
    common_texts = [
        " ".join(rng.choices(["a b c x", "d b c y", "e", generate_text(rng, 1)], k=20))
        for _ in range(40)
    ]
    train_texts = [
        *common_texts,
        *["seldom seen together"] * 3,
        *["q b c z"] * 4,
        *BLANK_TEXTS,
    ]
    reference = ReferenceSuffixTree(train_texts, depth=3, min_count=3)
    assert {("seldom",), ("q", "b", "c")} <= reference.kept and reference.counts[
        "q",
    ] < min_share * reference.total

    tree = train_suffix_tree(
        make_corpus(spark, enumerate(train_texts)), min_share=min_share
    )
    texts = [*train_texts, "seldom e", "q b", "c z", "unheard of"]
    scored = collect_checked_records(
        score_texts(make_corpus(spark, enumerate(texts)), tree), "score", "n_tokens"
    )
    assert len(scored) == len(texts) and all(
        len(level) <= 1 / min_share for level in tree.levels
    )
    for row in scored:
        text = texts[row["doc_id"]]
        assert row["n_known"] == sum(
            token in reference.vocabulary for token in tokenize(text)
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (reference.score(text, 0), reference.score(text, 3))
        )


def test_scores_match_reference_with_many_shards_and_skewed_rare_words(
    spark, monkeypatch
):
    monkeypatch.setattr("platebook.llm.parcels.SMALL_BYTES", 1)
    monkeypatch.setattr("platebook.llm.parcels.SHARD_KEYS", 200)
    rng = random.Random(2)
    common_texts = [
        " ".join(rng.choices(["a b c x", "d b c y", "e", generate_text(rng, 1)], k=20))
        for _ in range(40)
    ]
    train_texts = [*common_texts, *["seldom seen together"] * 3, *BLANK_TEXTS]
    reference = ReferenceSuffixTree(train_texts, depth=3, min_count=3)

    tree = train_suffix_tree(make_corpus(spark, enumerate(train_texts)), min_share=0.15)
    texts = [*train_texts, *["seldom seen together unheard " * 300] * 6]
    scored = collect_checked_records(
        score_texts(make_corpus(spark, enumerate(texts)), tree), "score", "n_tokens"
    )
    assert len(scored) == len(texts)
    for row in scored:
        text = texts[row["doc_id"]]
        assert row["n_known"] == sum(
            token in reference.vocabulary for token in tokenize(text)
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (reference.score(text, 0), reference.score(text, 3))
        )


def test_long_ngrams_missing_from_tree_are_not_shuffled(spark, monkeypatch):
    rng = random.Random(3)
    train_texts = [
        " ".join(rng.choices(["a b c x", "d b c y", "e"], k=20)) for _ in range(20)
    ]
    reference = ReferenceSuffixTree(train_texts, depth=3, min_count=3)
    tree = train_suffix_tree(make_corpus(spark, enumerate(train_texts)), min_share=0.09)
    lookup_key_counts = []

    def expand_spy(*args):
        expanded_df = expand(*args)
        lookup_key_counts.append(expanded_df.agg(F.sum(length("key"))).first()[0] // 8)
        return expanded_df

    monkeypatch.setattr("platebook.llm.parcels.SMALL_BYTES", 1)
    monkeypatch.setattr(suffix_tree, "expand", expand_spy)
    texts = [
        *train_texts,
        *(
            " ".join(rng.choices("abcdxy", k=200)) + " " + generate_text(rng, 50)
            for _ in range(40)
        ),
    ]
    scored = collect_checked_records(
        score_texts(make_corpus(spark, enumerate(texts)), tree), "score", "n_tokens"
    )
    assert {row["doc_id"]: row["score"] for row in scored} == pytest.approx(
        {doc_id: reference.score(text, 3) for doc_id, text in enumerate(texts)}
    )
    assert sum(lookup_key_counts) < 1.5 * sum(row["n_tokens"] for row in scored)
    assert len(lookup_key_counts) <= 4


def test_keys_differing_only_in_low_bits_are_counted_separately():
    keys = np.array([5, 4, 5, -1, 4, 5, -2, 1 << 62, -1])
    for counts in (None, np.ones(len(keys), np.uint32)):
        key_indices, totals = suffix_tree._count_by_key(keys, counts)
        assert sorted(zip(keys[key_indices], totals, strict=True)) == sorted(
            Counter(keys).items()
        )


def test_ngram_keys_do_not_collide_on_small_vocabulary():
    texts = [
        " ".join(words) for size in range(9) for words in product("abc", repeat=size)
    ]
    levels = suffix_tree._sequence_keys(*suffix_tree._tokenize(pa.array(texts)), 9)
    keys = np.concatenate([keys[is_complete] for keys, is_complete in levels]).tolist()
    sequences = [tokenize(text) for text in texts]
    ngrams = [
        tokens[i : i + size]
        for size in range(1, 10)
        for tokens in sequences
        for i in range(len(tokens) - size + 1)
    ]
    assert (
        len(set(keys)) == len(set(ngrams)) == len(set(zip(keys, ngrams, strict=True)))
    )


def test_training_leaves_only_model_files_on_disk(spark):
    scratch_dir = Path(get_scratch_dir(spark))
    files_before = set(scratch_dir.rglob("*.parquet"))
    tree = train_suffix_tree(make_df(spark, "text string", [("a b c x d b c y",)] * 20))
    files_after = set(scratch_dir.rglob("*.parquet"))
    assert files_before <= files_after
    assert {path.name for path in files_after - files_before} == {
        Path(name).name for name in tree.rare.inputFiles()
    }


def test_min_share_bounds_tree_size(spark):
    text = " ".join(random.Random(0).choices("abcdefgh", range(1, 9), k=5000))
    tree = train_suffix_tree(make_corpus(spark, [(1, text)]), min_share=0.04)
    assert 1 < len(tree.levels) and all(len(level) <= 25 for level in tree.levels)
    assert len(tree.levels[0]) + tree.vocabulary.count() == tree.distinct_tokens == 9


def test_empty_corpus_in_training_and_scoring(spark):
    tree = train_suffix_tree(make_corpus(spark, []))
    scored = collect_checked_records(
        score_texts(make_corpus(spark, [(1, "a b")]), tree), "score", "n_tokens"
    )
    assert to_sorted_tuples(scored, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]
    assert score_texts(make_corpus(spark, []), tree).isEmpty()
