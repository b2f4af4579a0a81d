"""Language identification by error-correcting output codes.

Every language has a codeword. Each bit splits the languages in two and has its own binary classifier: naive
Bayes over hashed byte n-grams. A text is assigned to the codeword nearest its predicted bits, using a logistic loss
that weights each bit by its classifier's accuracy on that language (Escalera, Pujol and Radeva, "On the decoding
process in ternary error-correcting output codes", 2010). Decoding therefore tolerates a few misclassified bits.

Texts that are null or have no letters are labelled ``und`` with score 0, as are all texts if the training set was
empty. Training excludes rows without a ``lang`` and counts duplicate texts once. Ties resolve to the language that
sorts first and are flagged as ambiguous. Ids are ignored. An empty corpus produces an empty result, and texts are
never truncated. Extra columns of any name are preserved unless an output column overwrites them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit, struct, xxhash64

from platebook.llm.batches import annotate, expand
from platebook.llm.steps import sample_per_label, store
from platebook.llm.words import (
    SPACE_BYTE,
    Words,
    to_list_array,
    sliding_number_view,
    to_struct_array,
    sum_by_group,
)

UNDETERMINED = "und"

_NGRAM_BYTES = (2, 3, 4)
_BUCKET_BITS = 16
_MAX_CODE_BITS = 31
_SMOOTHING = 0.01
# Target margin for the median text of the language closest to a classifier's decision boundary.
_TYPICAL_MARGIN = 4.0
# A text with this many n-grams gets half the margin of a similar long text.
_SHRINKAGE_NGRAMS = 10


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained language identification model."""

    languages: list[str]
    codewords: np.ndarray
    """Code matrix of -1 or 1, indexed by language and bit."""
    weights: np.ndarray
    """Weights indexed by bit and n-gram bucket. A bit's margin is the mean weight of a text's n-grams."""
    reliability: np.ndarray
    """Loss weights indexed by language and bit. Each language's weights sum to the number of bits."""


def train_language_classifier(
    docs: DataFrame, examples_per_language: int = 5000, max_languages: int = 256
) -> LanguageClassifier:
    """Train on the ``text`` and ``lang`` of at most ``examples_per_language`` documents per language.

    Model size grows with the number of languages, so exceeding ``max_languages`` raises ``ValueError``.
    """
    labelled = docs.where(col("text").rlike(r"\p{L}")).select(
        "lang", xxhash64("text").alias("key"), "text"
    )
    sampled_keys = store(
        sample_per_label(
            store(labelled.drop("text")), "lang", "key", examples_per_language
        )
    )
    languages = sorted(
        lang
        for (lang,) in sampled_keys.select("lang").distinct().head(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    codewords = _build_codewords(len(languages))
    if not codewords.size:
        return LanguageClassifier(
            languages, codewords, np.zeros((0, 1 << _BUCKET_BITS)), codewords
        )
    label = (array_position(lit(languages), col("lang")) - 1).alias("label")
    examples = labelled.join(broadcast(sampled_keys), ["lang", "key"]).dropDuplicates(
        ["lang", "key"]
    )
    examples = store(examples.select(label, "text"))
    weights = _log_likelihood_ratios(examples, codewords)
    # Centre each decision boundary between the closest languages on either side, then measure training accuracy.
    train_scores = (
        annotate(
            examples, partial(_mean_weight_records, weights), "means array<double>"
        )
        .drop("text")
        .toPandas()
    )
    means = [
        np.stack(lang_means) for _, lang_means in train_scores.groupby("label")["means"]
    ]
    medians = np.array([np.median(lang_means, axis=0) for lang_means in means])
    min_positive = np.where(codewords > 0, medians, np.inf).min(axis=0)
    max_negative = np.where(codewords < 0, medians, -np.inf).max(axis=0)
    centre = (min_positive + max_negative) / 2
    scale = 2 * _TYPICAL_MARGIN / np.maximum(min_positive - max_negative, 0.1)
    accuracy = np.array(
        [
            ((lang_means - centre) * codeword > 0).mean(axis=0)
            for lang_means, codeword in zip(means, codewords, strict=True)
        ]
    )
    reliability = (accuracy + _SMOOTHING) / (accuracy + _SMOOTHING).mean(
        axis=1, keepdims=True
    )
    return LanguageClassifier(
        languages,
        codewords,
        ((weights.T - centre) * scale).T.astype(np.float32, "C"),
        reliability,
    )


def with_language(
    docs: DataFrame, code: LanguageClassifier, min_lead: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``.

    A text is ambiguous if its language is undetermined, or if the top two scores differ by less than ``min_lead``.
    """
    return annotate(
        docs,
        partial(_predict_languages, code, min_lead),
        "lang_pred string, score double, ambiguous boolean",
    )


def drop_ambiguous_language(
    docs: DataFrame, code: LanguageClassifier, min_lead: float = 0.2
) -> DataFrame:
    """Drop the rows whose language is ambiguous, preserving all columns."""
    predictions = with_language(
        docs.select(struct("*").alias("row"), "text"), code, min_lead
    )
    return predictions.where(~col("ambiguous")).select("row.*")


def _build_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code, or a random code with well-separated codewords if that needs too many bits."""
    num_splits = 2 ** max(num_languages - 1, 0) - 1
    if num_splits <= _MAX_CODE_BITS:
        return (
            np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1
        ) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1, _MAX_CODE_BITS
    )
    return min(
        (rng.permuted(balanced_splits, axis=0) for _ in range(1000)),
        key=lambda code: np.triu(code @ code.T, 1).max(),
    )


def _log_likelihood_ratios(examples: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Compute the positive-to-negative log-likelihood ratio per bit and n-gram bucket, weighting languages equally."""
    partial_counts = expand(examples, _count_ngrams, "cell long, count long", 4 << 20)
    table = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(codewords), 1 << _BUCKET_BITS))
    counts.flat[table["cell"].to_numpy()] = table["count"].to_numpy()
    frequencies = (
        counts / counts.sum(axis=1, keepdims=True) + _SMOOTHING / counts.shape[1]
    )
    return np.array(
        [
            np.log(
                frequencies[bit > 0].mean(axis=0) / frequencies[bit < 0].mean(axis=0)
            )
            for bit in codewords.T
        ]
    )


def _count_ngrams(examples: pa.RecordBatch) -> dict:
    buckets, offsets = _hash_ngrams(examples["text"])
    label_offsets = np.repeat(
        examples["label"].to_numpy() << _BUCKET_BITS, np.diff(offsets)
    )
    counts = sum(
        np.bincount(
            label_offsets + bucket, minlength=label_offsets.max() + (1 << _BUCKET_BITS)
        )
        for bucket in buckets
    )
    return {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}


def _predict_languages(
    code: LanguageClassifier, min_lead: float, texts: pa.Array
) -> pa.Array:
    margins = _mean_weights(code.weights, texts)
    positive_weights = code.reliability * (code.codewords > 0)
    negative_weights = code.reliability * (code.codewords < 0)
    losses = (
        np.logaddexp(0, -margins) @ positive_weights.T
        + np.logaddexp(0, margins) @ negative_weights.T
    )
    odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    # The first column represents UNDETERMINED, and argmax selects it only when all scores are zero.
    scores = np.pad(
        odds / odds.sum(axis=1, keepdims=True) * has_letter[:, None], [(0, 0), (1, 1)]
    )
    second_score, top_score = np.sort(scores)[:, -2:].T
    predictions = pa.array([UNDETERMINED, *code.languages]).take(scores.argmax(axis=1))
    return to_struct_array(
        lang_pred=predictions,
        score=top_score,
        ambiguous=(top_score - second_score < min_lead) | (top_score == 0),
    )


def _mean_weight_records(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    return to_struct_array(
        means=to_list_array(
            np.full(len(texts), len(weights)), _mean_weights(weights, texts).ravel()
        )
    )


def _mean_weights(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute the mean n-gram weight per text and bit, shrunk towards zero for texts with few n-grams."""
    buckets, offsets = _hash_ngrams(texts)
    totals = np.zeros((len(weights), len(texts)))
    for bucket in buckets:
        for bit_totals, bit_weights in zip(totals, weights, strict=True):
            bit_totals += sum_by_group(bit_weights.take(bucket, mode="wrap"), offsets)
    return (totals / (np.diff(offsets) + _SHRINKAGE_NGRAMS)).T


def _hash_ngrams(texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Hash the n-grams that start in or just before a word. Return buckets per n-gram length and offsets per text."""
    words = Words.plain(texts)
    in_word = words.folded != SPACE_BYTE
    starts = np.flatnonzero(in_word[:-1] | in_word[1:])
    ngrams = sliding_number_view(words.folded, "<u4")[starts]
    # Shift out the bytes beyond the n-gram, then apply Fibonacci (golden ratio) hashing.
    hashes = (
        ((ngrams << 32 - 8 * length) + length) * np.uint32(0x9E3779B1)
        for length in _NGRAM_BYTES
    )
    return (
        (hashed >> 32 - _BUCKET_BITS).astype(np.intp) for hashed in hashes
    ), np.searchsorted(starts, words.offsets)
