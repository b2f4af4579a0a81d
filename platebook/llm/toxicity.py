"""Toxicity classification by multiple-instance learning: find toxic sentences using only document-level labels.

A sentence's probability of being toxic is a logistic function of the words and word prefixes it contains. A document
is toxic if any sentence is, so its probability is the noisy-OR of theirs. Training maximizes the likelihood of the
document labels alone. Feature weights are non-negative, so harmless text never offsets toxic text.

A null text or one without words has no sentences and scores 0. Rows with a null id or label are excluded from
training; a document with conflicting labels counts as toxic, and duplicate texts count once. Without examples of
both labels no feature is discriminative, and all sentences get the same score. A score equal to the threshold counts
as toxic. Duplicate rows are each scored. An empty corpus gives an empty result, and texts are never truncated.
Extra columns of any name are passed through, unless an output column replaces them.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, when, xxhash64

from platebook.llm.batches import annotate, expand
from platebook.llm.steps import sample_per_label, store
from platebook.llm.words import (
    SPACE_BYTE,
    Words,
    group_offsets,
    to_list_array,
    group_indices,
    to_struct_array,
    splitmix64,
    sum_by_group,
)

THRESHOLD = 0.3

_PREFIX_BYTES = (4, 5, 6, 7)
_SENTENCE_TERMINATORS = b".!?"
_INITIAL_BIAS = -7.0
_TRAINING_STEPS = 400
# A candidate feature must be this many times as common in toxic documents, and pass a G-test at the 5% level.
_MIN_LIFT = 3
_MIN_CHI_SQUARED = 3.84


@dataclass(frozen=True)
class SentenceModel:
    """A trained model: the log-odds of a sentence are the bias plus the weights of the features it contains."""

    features: pd.Index
    weights: np.ndarray
    bias: float


def train_sentence_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    max_features: int = 20_000,
    penalty: float = 0.5,
) -> SentenceModel:
    """Train on ``labels`` (``doc_id``, ``toxic`` as 0 or 1), using at most ``examples_per_label`` per class.

    Spark counts all features in those documents and selects the ``max_features`` most associated with toxicity.
    Only their occurrences are collected to the driver for fitting. ``penalty`` is the L1 cost per unit of weight, in
    nats; it favors features that explain many documents over those that merely co-occur with them.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = store(
        doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    sampled_labels = broadcast(
        store(sample_per_label(doc_labels, "toxic", "doc_id", examples_per_label))
    )
    examples = store(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    features = pd.Index(
        _select_features(examples, max_features).toArrow()["feature"].to_numpy()
    )
    bags = annotate(
        examples,
        partial(_build_feature_bags, features),
        "sentences long, sentence array<long>, feature array<long>",
    )
    bags = bags.withColumn("text", xxhash64("toxic", "text")).toArrow().sort_by("text")
    return _fit_model(
        features, bags, dict(doc_labels.groupBy("toxic").count().collect()), penalty
    )


def with_toxicity(
    docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``offending``, which lists the sentences that individually reach the threshold.

    Each sentence has a ``score`` and a span from ``start`` (inclusive) to ``end`` (exclusive), in code points.
    """
    schema = "score double, predicted int, offending array<struct<start long, end long, score double>>"
    return annotate(docs, partial(_score_batch, model, threshold), schema)


def _select_features(examples: DataFrame, limit: int) -> DataFrame:
    """Select features overrepresented in toxic documents given their share of all text, ranked by G-statistic."""
    partial_counts = expand(
        examples,
        _count_features_by_label,
        "feature long, toxic long, clean long",
        4 << 20,
    )
    sum_exprs = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    counts = store(partial_counts.groupBy("feature").agg(*sum_exprs))
    total_toxic, total_clean = (total or 0 for total in counts.agg(*sum_exprs).first())
    toxic_share = (total_toxic + 1) / (total_toxic + total_clean + 2)
    toxic, clean = col("toxic"), col("clean")

    def g_test_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, 2 * count * log(count / (expected_share * (toxic + clean)))
        ).otherwise(0)

    return (
        counts.where(toxic / toxic_share > _MIN_LIFT * clean / (1 - toxic_share))
        .withColumn(
            "evidence",
            g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share),
        )
        .where(col("evidence") >= _MIN_CHI_SQUARED)
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
    )


def _fit_model(
    features: pd.Index, bags: pa.Table, label_counts: dict[bool, int], penalty: float
) -> SentenceModel:
    """Minimize the L1-regularized loss with Rprop, weighting examples to match the class balance of all labels."""
    is_toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    sample_weights = (
        np.array([label_counts.get(label, 0) for label in is_toxic])
        / np.bincount(is_toxic)[is_toxic.astype(int)]
    )
    sample_weights *= len(is_toxic) / max(sample_weights.sum(), 1)
    bounds = group_offsets(sentence_counts)
    feature_idx = pc.list_flatten(bags["feature"]).to_numpy()
    bag_starts = np.repeat(
        bounds[:-1], pc.list_value_length(bags["sentence"]).to_numpy()
    )
    active_sentences, sentence_idx = np.unique(
        bag_starts + pc.list_flatten(bags["sentence"]).to_numpy(), return_inverse=True
    )
    # A bag's sentences without features are equivalent, so they collapse into one instance weighted by their count.
    bag_idx = np.searchsorted(bounds, active_sentences, "right") - 1
    instance_counts = np.concatenate(
        [
            np.ones(len(bag_idx)),
            sentence_counts - np.bincount(bag_idx, minlength=len(is_toxic)),
        ]
    )
    bag_idx = np.concatenate([bag_idx, np.arange(len(is_toxic))])
    params = np.append(np.zeros(len(features)), _INITIAL_BIAS)
    step_sizes = np.full(len(params), 0.1)
    prev_grad_sign = np.zeros(len(params))
    # At zero weight a rare feature barely affects the loss, so the penalty ramps up only after the weights have grown.
    for l1_penalty in penalty * np.clip(np.linspace(-1, 9, _TRAINING_STEPS), 0, 1):
        hazard = np.logaddexp(
            0, params[-1] + np.bincount(sentence_idx, params[feature_idx], len(bag_idx))
        )
        bag_hazard = np.clip(np.bincount(bag_idx, instance_counts * hazard), 1e-12, 50)
        logit_grad = (
            (sample_weights * np.where(is_toxic, -1 / np.expm1(bag_hazard), 1))[bag_idx]
            * instance_counts
            * -np.expm1(-hazard)
        )
        grad_sign = np.sign(
            np.append(
                np.bincount(feature_idx, logit_grad[sentence_idx], len(features))
                + l1_penalty,
                logit_grad.sum(),
            )
        )
        step_sizes = np.clip(
            step_sizes * np.where(grad_sign * prev_grad_sign < 0, 0.5, 1.1), 1e-3, 0.2
        )
        params = params - step_sizes * grad_sign
        prev_grad_sign = grad_sign
        params[:-1] = np.maximum(params[:-1], 0)
    is_nonzero = params[:-1] > 0
    return SentenceModel(features[is_nonzero], params[:-1][is_nonzero], params[-1])


def _score_batch(model: SentenceModel, threshold: float, texts: pa.Array) -> pa.Array:
    words = Words.plain(texts)
    sentence_bounds, text_bounds = _split_sentences(words)
    sentence_idx, feature_idx = _find_feature_occurrences(
        model.features, words, sentence_bounds
    )
    # Noisy-OR multiplies the probabilities that sentences are non-toxic, so their negative logs can be summed.
    hazard = np.logaddexp(
        0,
        model.bias
        + np.bincount(
            sentence_idx, model.weights[feature_idx], len(sentence_bounds) - 1
        ),
    )
    doc_scores = -np.expm1(-sum_by_group(hazard, text_bounds))
    sentence_scores = -np.expm1(-hazard)
    is_toxic = sentence_scores >= threshold
    counts = sum_by_group(is_toxic, text_bounds)
    starts = words.starts[sentence_bounds[:-1][is_toxic]]
    ends = words.ends[sentence_bounds[1:][is_toxic] - 1]
    spans = {
        "start": words.code_points(starts, group_indices(counts)),
        "end": words.code_points(ends, group_indices(counts)),
    }
    offending = to_list_array(
        counts, to_struct_array(**spans, score=sentence_scores[is_toxic])
    )
    return to_struct_array(
        score=doc_scores,
        predicted=(doc_scores >= threshold).astype(np.int32),
        offending=offending,
    )


def _build_feature_bags(features: pd.Index, texts: pa.Array) -> pa.Array:
    """Return each text's sentence count and its (sentence, feature) index pairs."""
    words = Words.plain(texts)
    sentence_bounds, text_bounds = _split_sentences(words)
    sentence_idx, feature_idx = _find_feature_occurrences(
        features, words, sentence_bounds
    )
    counts = np.diff(np.searchsorted(sentence_idx, text_bounds))
    local_idx = sentence_idx - np.repeat(text_bounds[:-1], counts)
    return to_struct_array(
        sentences=np.diff(text_bounds),
        sentence=to_list_array(counts, local_idx),
        feature=to_list_array(counts, feature_idx),
    )


def _count_features_by_label(examples: pa.RecordBatch) -> dict:
    """Count the toxic and clean documents that contain each feature."""
    words = Words.plain(examples["text"])
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    text_idx = group_indices(words.counts)
    frames = (
        pd.DataFrame({"feature": keys, "text": text_idx[word_idx]})
        for word_idx, keys in _extract_features(words)
    )
    doc_features = pd.concat(frame.drop_duplicates() for frame in frames)
    feature_idx, features = pd.factorize(doc_features["feature"].to_numpy())
    toxic_counts = np.bincount(
        feature_idx[is_toxic[doc_features["text"]]], minlength=len(features)
    )
    return {
        "feature": features,
        "toxic": toxic_counts,
        "clean": np.bincount(feature_idx) - toxic_counts,
    }


def _find_feature_occurrences(
    features: pd.Index, words: Words, sentence_bounds: np.ndarray
) -> np.ndarray:
    """Return the sorted, distinct (sentence, feature) index pairs for ``features`` as a two-row array."""
    pairs = []
    for word_idx, keys in _extract_features(words):
        feature_idx = features.get_indexer(keys)
        pairs.append(
            [
                np.searchsorted(sentence_bounds, word_idx[feature_idx >= 0], "right")
                - 1,
                feature_idx[feature_idx >= 0],
            ]
        )
    return np.unique(np.hstack(pairs), axis=1)


def _extract_features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, feature keys) for whole words and for each prefix length."""
    lengths = words.ends - words.starts
    feature_groups = [(np.arange(len(lengths)), words.hashes().view(np.int64))]
    for length in _PREFIX_BYTES:
        word_idx = np.flatnonzero(lengths >= length)
        feature_groups.append(
            (word_idx, splitmix64(words.leading_bytes(length)[word_idx]).view(np.int64))
        )
    return feature_groups


def _split_sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each sentence's first word and each text's first sentence, both followed by the total.

    A sentence ends at a newline, or at a period, question mark or exclamation mark not directly followed by a word.
    """
    terminators = np.flatnonzero(
        np.isin(words.raw, np.frombuffer(_SENTENCE_TERMINATORS, np.uint8), kind="sort")
    )
    breaks = np.concatenate(
        [
            [0],
            terminators[words.folded[terminators + 1] == SPACE_BYTE],
            np.flatnonzero(words.raw == ord("\n")),
        ]
    )
    sentence_bounds = np.unique(np.searchsorted(words.starts, breaks))
    return sentence_bounds, np.searchsorted(sentence_bounds, words.bounds)
