"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996).

Tokens are ASCII-lowercased words, plus one end-of-text token per text. The root of the tree is the unigram
distribution with add-one smoothing. Deeper nodes are longer contexts, each kept only if its next-token distribution
diverges enough from that of its suffix. A token is predicted from the longest retained context that precedes it.

All counts are exact and cover all training texts. An n-gram enters the tree if it occurs at least ``min_count`` times,
regardless of corpus size, so counting, smoothing and pruning run on DataFrames. Only the most frequent entries are
sent to every task. The rest stay in a DataFrame, which is joined to each text's rare tokens and n-grams. There are
several n-grams per token, so they are counted and joined in packed rows, one key range at a time. Bloom filters
drop most n-grams that cannot be in the tree, with no false negatives.

A null text is treated as empty, so it contains only the end-of-text token. Duplicate rows are each counted and
scored, and ids are ignored. Without training data, all tokens are unknown and have probability 1. An empty corpus
gives an empty result, and texts are never truncated. Words and n-grams are compared by 64-bit hashes. Extra
columns of any name are passed through, unless an output column replaces them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from platebook.llm.batches import annotate, expand, chunk_slices
from platebook.llm.bloom import MAX_WORDS
from platebook.llm.parcels import (
    KeyRange,
    plan_key_ranges,
    pack_groups,
    parcels,
    fast_mod,
    unpack_groups,
)
from platebook.llm.steps import store
from platebook.llm.words import (
    Words,
    group_offsets,
    to_list_array,
    to_struct_array,
    splitmix64,
    sum_by_group,
)
from platebook.operators.joins import HOT_KEY_SHARE
from platebook.session import preferring
from platebook.sources.scratch import (
    Materializer,
    eager_shuffle_cleanup,
    working_tables,
)

_END = 0
_DISCOUNT = 0.75
_COUNTING_BYTES = 4 << 20
# An encoded text has a two-byte code per token. Tokens with the sentinel code have their keys in ``uncoded``.
_CODED = "text binary, uncoded binary"
_NO_CODE = 0xFFFF
_CODED_BYTES = 2 << 20
# Approximate shuffle bytes to count one n-gram, and to look one up.
_TALLY_BYTES, _LOOKUP_BYTES = 17, 13
# From this level on, few n-grams are in the tree, so a Bloom filter is applied before the lookup.
_SIEVED_LEVEL = 2
# Keys that pass a Bloom filter have a higher hit rate, so a lookup returns about this many extra bytes.
_ANSWER_BYTES = 2
# A row id consists of a block id followed by a two-byte offset within the block.
_BLOCK_ROWS = 1 << 16
# Sampling interval for detecting hot keys among the rare ones. This only affects which tasks look them up.
_NOTE_EVERY = 997
_PROBE_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18
# Approximate number of keys per chunk. Arrays of this size stay in the CPU cache and reuse their memory.
_PIECE_KEYS = 1 << 15
_MIXER = np.uint64(0x9E3779B97F4A7C15)
# AQE uses a shuffled hash join, avoiding a sort, when every partition of one side is below this size.
_HASH_JOINS = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"


@dataclass(frozen=True)
class _Sieve:
    """A size-capped Bloom filter for use in a task. Overfilling adds false positives, but never false negatives."""

    words: np.ndarray

    @classmethod
    def of_keys(cls, df: DataFrame, size: float) -> "_Sieve":
        """Build a filter for about ``size`` keys from the ``key`` column, which is already hashed."""
        words = np.zeros(cls._size(size), np.int64)
        positions = (
            shiftright("key", shift).bitwiseAND(63).cast("int")
            for shift in _PROBE_SHIFTS
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        word_masks = (
            df.groupBy(pmod(shiftright("key", _WORD_SHIFT), len(words)))
            .agg(bit_or(mask))
            .toArrow()
        )
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(words)

    @classmethod
    def passes(cls, size: float, n_present: int, n_probed: int) -> int:
        """Estimate how many of ``n_probed`` keys pass a filter of ``size`` keys containing ``n_present`` of them."""
        fill_ratio = -math.expm1(-len(_PROBE_SHIFTS) * size / (64 * cls._size(size)))
        return math.ceil(
            min(
                n_present + (n_probed - n_present) * fill_ratio ** len(_PROBE_SHIFTS),
                n_probed,
            )
        )

    @staticmethod
    def _size(keys: float) -> int:
        return min(int(keys) // 4 + 1, MAX_WORDS)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        mask = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in _PROBE_SHIFTS)
        )
        return (
            self.words.take(fast_mod(keys >> _WORD_SHIFT, len(self.words))) & mask
            == mask
        )


@dataclass(frozen=True)
class SuffixTree:
    """A trained model. Level k holds n-grams of k + 1 tokens.

    The gains of all n-grams in a text sum to the log10 ratio of its probability under the tree to that under the root.
    """

    rare: DataFrame
    """The ``key``, ``level``, ``count`` and ``gain`` of each entry that is not sent to tasks."""
    train_tokens: int
    distinct_tokens: int
    levels: list[pd.Index]
    """The keys of the frequent entries, which are sent to tasks along with their ``root_counts`` and ``gains``."""
    root_counts: np.ndarray
    gains: list[np.ndarray]

    @property
    def vocabulary(self) -> DataFrame:
        """Each rare training token's ``key`` and ``count``."""
        return self.rare.where(col("level") == 0).select("key", "count")


def train_suffix_tree(
    docs: DataFrame,
    max_context: int = 3,
    min_share: float = 1e-6,
    min_count: int = 3,
    penalty: float = 0.5,
) -> SuffixTree:
    """Train a suffix tree on all of ``docs``, starting with unigrams and adding one context length at a time.

    A context is kept if its count times its Kullback-Leibler divergence from its suffix exceeds ``penalty``
    times ln(tokens) for each next token stored for it. The default is the Bayesian information criterion.

    Entries with a count of at least ``min_share`` of all tokens are sent to every task, so at most 1 / ``min_share``
    per level. This only determines where an entry is looked up and does not affect scores.
    """
    texts = docs.select("text")
    with preferring(docs.sparkSession, *_HASH_JOINS), working_tables(
        docs.sparkSession
    ) as materialize:
        vocabulary = materialize(_count_tokens(texts))
        total, distinct = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        meets_min_count = col("count") >= min_count
        is_frequent = col("count") >= max(min_count, min_share * total)
        tables = [
            vocabulary.where(meets_min_count).withColumn(
                "chance", (col("count") + 1) / (total + distinct + 1)
            )
        ]
        common = _build_vocabulary(
            *(
                column.to_numpy()
                for column in vocabulary.where(is_frequent).toArrow().columns
            )
        )
        with working_tables(docs.sparkSession) as materialize_texts:
            coded = materialize_texts(
                annotate(
                    texts,
                    lambda batch: to_struct_array(
                        **_encode_tokens(*_tokenize(batch), common)
                    ),
                    _CODED,
                )
            )
            for level in range(1, max_context + 1):
                size, n_present = (
                    tables[-1].agg(count("*"), coalesce(F.sum("count"), lit(0))).first()
                )
                count_range = partial(
                    _count_sequences,
                    coded,
                    common,
                    level,
                    _Sieve.of_keys(tables[-1], size),
                    min_count,
                )
                with working_tables(docs.sparkSession) as materialize_counts:
                    key_ranges = plan_key_ranges(
                        docs.sparkSession,
                        _Sieve.passes(size, n_present, total),
                        _TALLY_BYTES,
                        total,
                    )
                    ngram_counts = reduce(
                        DataFrame.union,
                        (
                            materialize_counts(count_range(key_range))
                            for key_range in key_ranges
                        ),
                    )
                    tables.append(_smooth_level(ngram_counts, tables[-1], materialize))
        cost = penalty * math.log(max(total, 1))
        root = vocabulary.select(
            "key", lit(0).alias("level"), "count", lit(0.0).alias("gain")
        )
        terms = reduce(
            DataFrame.union,
            _pruned_log_terms(tables, cost, materialize),
            root.where(meets_min_count),
        )
        summed = terms.groupBy("key", "level", "count").agg(
            (F.sum("gain") / math.log(10)).alias("gain")
        )
        # Most tokens are too rare to be a context, so they have no terms to aggregate.
        summed = summed.union(root.where(~meets_min_count))
        entries = reduce(
            DataFrame.union,
            (store(summed.where(col("level") == i)) for i in range(len(tables))),
        )
    rare = entries.where(~is_frequent)
    frequent = entries.where(is_frequent).toArrow()
    frequent_by_level = [
        frequent.filter(pc.field("level") == level) for level in range(len(tables))
    ]
    return SuffixTree(
        rare=rare,
        train_tokens=total,
        distinct_tokens=distinct,
        levels=[pd.Index(table["key"].to_numpy()) for table in frequent_by_level],
        root_counts=frequent_by_level[0]["count"].to_numpy(),
        gains=[table["gain"].to_numpy() for table in frequent_by_level],
    )


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score each row, replacing ``text`` with the score columns.

    ``score`` is the text's log10 probability and ``base_score`` is the same under the root alone. Of its ``n_tokens``
    tokens, ``n_known`` occurred in training. ``perplexity`` is comparable across texts of different lengths.
    """
    common = _build_vocabulary(tree.levels[0].to_numpy(), tree.root_counts)
    score_frequent = partial(
        _score_frequent_entries, tree.levels, tree.root_counts, tree.gains, common
    )
    schema = (
        "n_tokens long, n_frequent long, frequent double, gain double, n_rare long, n_sieved long, "
        f"noted array<long>, {_CODED}, depths binary"
    )
    walked = annotate(
        docs.select(struct("*").withField("text", lit("")).alias("doc"), "text"),
        score_frequent,
        schema,
    )
    # Materialize the row ids before they are used, so a task retry cannot change them.
    walked = store(walked.withColumn("row", monotonically_increasing_id()))
    n_entries, n_bloom_entries = tree.rare.agg(
        count("*"), count_if(col("level") >= _SIEVED_LEVEL)
    ).first()
    key_ranges, hot_keys = _plan_lookups(walked, tree, n_entries, n_bloom_entries)
    score_range = partial(
        _sum_rare_scores,
        walked,
        common,
        tree,
        hot_keys,
        n_bloom_entries / len(key_ranges),
    )
    partial_scores = reduce(
        DataFrame.union, (store(score_range(key_range)) for key_range in key_ranges)
    )
    rare_scores = partial_scores.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in ("n_seen", "seen", "rare_gain"))
    )
    n_tokens = col("n_tokens")
    log_normalizer = math.log10(tree.train_tokens + tree.distinct_tokens + 1)
    base_score = (
        col("frequent") + coalesce("seen", lit(0.0)) - n_tokens * log_normalizer
    )
    score = base_score + col("gain") + coalesce("rare_gain", lit(0.0))
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": col("n_frequent") + coalesce("n_seen", lit(0)),
        "base_score": base_score,
        "score": score,
        "perplexity": F.pow(10.0, -score / n_tokens),
    }
    doc = col("doc")
    for name, column in output_columns.items():
        doc = doc.withField(name, column)
    return (
        walked.join(rare_scores, "row", "left")
        .select(doc.alias("doc"))
        .select("doc.*")
        .drop("text")
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of each distinct token."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = np.concatenate(
            [
                _tokenize(batch["text"][row_slice])[0]
                for row_slice in chunk_slices(batch["text"], 8 * _PIECE_KEYS)
            ]
        )
        return dict(
            zip(("key", "count"), np.unique(tokens, return_counts=True), strict=True)
        )

    partial_counts = expand(texts, count_batch, "key long, count long", _COUNTING_BYTES)
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_sequences(
    coded: DataFrame,
    common: pd.Index,
    level: int,
    below: _Sieve,
    min_count: int,
    part: KeyRange,
) -> DataFrame:
    """Return the ``key``, ``context``, ``suffix`` and ``count`` of a level's n-grams within one key range.

    The context omits the last token and the suffix omits the first, so neither is rarer than the n-gram. An n-gram
    is shuffled only if both pass ``below``, the Bloom filter of the previous level.
    """

    def iter_candidates(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for _, tokens, bounds in _decode_tokens(batch, common):
            *_, (prev_keys, _), (keys, is_valid) = _sequence_keys(
                tokens, bounds, level + 1
            )
            ends = np.flatnonzero(is_valid & part.holds(keys))
            ends = ends.compress(below.may_hold(prev_keys[ends]))
            ends = ends.compress(below.may_hold(prev_keys[ends - 1]))
            yield keys[ends], prev_keys[ends - 1], prev_keys[ends]

    def count_batch(batch: pa.RecordBatch) -> dict:
        keys, contexts, suffixes = map(
            np.concatenate, zip(*iter_candidates(batch), strict=True)
        )
        unique_idx, counts = _count_by_key(keys)
        values = {
            "context": contexts[unique_idx],
            "suffix": suffixes[unique_idx],
            "n": counts.astype(np.uint32),
        }
        shards, fields = parcels(fast_mod(keys[unique_idx], part.shards), **values)
        return {"shard": shards, **fields}

    def merge_counts(shard: pa.Table) -> pa.Table:
        contexts = unpack_groups(shard["context"], np.int64)
        suffixes = unpack_groups(shard["suffix"], np.int64)
        keys = _combine_hashes(contexts, suffixes)
        unique_idx, counts = _count_by_key(keys, unpack_groups(shard["n"], np.uint32))
        entry_idx = unique_idx[counts >= min_count]
        counts = counts[counts >= min_count]
        return pa.table(
            {
                "key": keys[entry_idx],
                "context": contexts[entry_idx],
                "suffix": suffixes[entry_idx],
                "count": counts,
            }
        )

    partial_counts = expand(
        coded,
        count_batch,
        "shard int, context binary, suffix binary, n binary",
        _CODED_BYTES,
    )
    return part.by_shard(partial_counts).applyInArrow(
        merge_counts, "key long, context long, suffix long, count long"
    )


def _count_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and its count (or the sum of its ``counts``)."""
    # Sorting the keys with their indices packed into the low bits is fast, and leaves the exact sort little to do.
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    starts = np.flatnonzero(is_first)
    if counts is None:
        return order[starts], np.diff(starts, append=len(keys))
    return order[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _smooth_level(
    ngram_counts: DataFrame, below: DataFrame, materialize: Materializer
) -> DataFrame:
    """Materialize a level and add ``chance``, the discounted probability of each n-gram's last token in its context."""
    suffixes = below.select(
        col("key").alias("suffix"), col("chance").alias("suffix_chance")
    )
    contexts = below.select(
        col("key").alias("context"), col("count").alias("context_count")
    )
    joined = materialize(
        ngram_counts.join(suffixes, "suffix").join(contexts, "context")
    )
    return joined.withColumn(
        "chance", (col("count") - _DISCOUNT) / col("context_count")
    )


def _pruned_log_terms(
    tables: list[DataFrame], cost: float, materialize: Materializer
) -> Iterator[DataFrame]:
    """Prune the tree and yield (key, level, count, natural-log factor) rows for retained contexts and their n-grams.

    The probability mass left by a context's stored tokens goes to the other tokens in proportion to its suffix's
    distribution, so every distribution sums to 1. Every context is followed by some token, so the backoff weight is
    added to the context itself and subtracted from each of its stored n-grams.
    """
    gain = log(col("chance") / col("suffix_chance"))
    leftover_mass = 1 - (F.sum("count") - _DISCOUNT * count("*")) / col("context_count")
    backoff = log(leftover_mass / (1 - F.sum("suffix_chance")))
    diverges = col("context_count") * (
        F.sum(col("chance") * gain) + leftover_mass * backoff
    ) > cost * count("*")
    retained_contexts = None
    for level in range(len(tables) - 1, 0, -1):
        ngrams = tables[level]
        contexts = ngrams.groupBy("context", "context_count").agg(
            backoff.alias("backoff"), diverges.alias("stays")
        )
        if retained_contexts is not None:
            # The path to a retained context passes through all of its suffixes, so retain those too.
            child_contexts = ngrams.join(
                retained_contexts.select(col("context").alias("key")),
                "key",
                "left_semi",
            )
            required_suffixes = child_contexts.select(
                col("suffix").alias("context"), lit(True).alias("needed")
            ).distinct()
            contexts = contexts.join(required_suffixes, "context", "left").withColumn(
                "stays", coalesce("needed", "stays")
            )
        retained_contexts = materialize(
            contexts.where("stays").select("context", "context_count", "backoff")
        )
        yield retained_contexts.select(
            "context", lit(level - 1), "context_count", "backoff"
        )
        retained_ngrams = ngrams.join(
            retained_contexts.drop("context_count"), "context"
        )
        yield retained_ngrams.select("key", lit(level), "count", gain - col("backoff"))


def _plan_lookups(
    walked: DataFrame, tree: SuffixTree, n_entries: int, n_bloom_entries: int
) -> tuple[list[KeyRange], list[int]]:
    """Return the key ranges for looking up the texts' rare keys, and the hot keys among them.

    The tree has ``n_entries`` rare entries, of which ``n_bloom_entries`` go into Bloom filters. Each range has its
    own filter, so more ranges mean fewer false positives.
    """
    totals = walked.agg(F.sum("n_tokens"), F.sum("n_rare"), F.sum("n_sieved")).first()
    n_tokens, n_lookups, n_probed = (total or 0 for total in totals)
    uses_bloom_filter = col("level") >= _SIEVED_LEVEL
    sample_counts = walked.select(explode("noted").alias("key")).groupBy("key").count()
    with eager_shuffle_cleanup(walked.sparkSession):
        sample_hits = (
            sample_counts.join(tree.rare.where(uses_bloom_filter), "key", "left_semi")
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )
    key_ranges = []
    min_ranges = 0
    n_tokens = max(n_tokens, tree.train_tokens)
    while not 0 < len(key_ranges) <= min_ranges:
        min_ranges += 1
        n_shuffled = (
            n_lookups
            - n_probed
            + _Sieve.passes(
                n_bloom_entries / min_ranges, sample_hits * _NOTE_EVERY, n_probed
            )
            + n_entries
        )
        key_ranges = plan_key_ranges(
            walked.sparkSession,
            n_shuffled,
            _LOOKUP_BYTES + _ANSWER_BYTES,
            n_tokens,
            min_ranges,
        )
    return key_ranges, [
        key
        for key, _ in sample_counts.where(
            col("count") > 1 + HOT_KEY_SHARE * n_shuffled / _NOTE_EVERY
        ).collect()
    ]


def _sum_rare_scores(
    walked: DataFrame,
    common: pd.Index,
    tree: SuffixTree,
    hot: list[int],
    sieve_size: float,
    part: KeyRange,
) -> DataFrame:
    """Sum what the rare entries in one key range contribute to each ``row``: ``n_seen`` tokens and both scores.

    The texts' keys are cogrouped with the entries by shard, and the matches are then aggregated by row block.
    To avoid skew, the entry of a ``hot`` key is replicated to every shard, and each text picks one by its row id hash.
    """
    n_levels, hot = len(tree.levels), [key for key in hot if part.holds(key)]
    range_entries = tree.rare.where(col("key").between(part.low, part.high))
    bloom_filter = _Sieve.of_keys(
        range_entries.where(col("level") >= _SIEVED_LEVEL), sieve_size
    )

    def iter_rare_keys(
        batch: pa.RecordBatch, blocks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for chunk, tokens, bounds in _decode_tokens(batch, common):
            row_ids = chunk["row"].to_numpy()
            depths = unpack_groups(chunk["depths"], _depth_dtype(n_levels))
            keys = []
            counts = []
            for level, (ngram_keys, is_valid) in enumerate(
                _sequence_keys(tokens, bounds, n_levels)
            ):
                ends = np.flatnonzero(
                    is_valid & (depths <= level) & part.holds(ngram_keys)
                )
                if level >= _SIEVED_LEVEL:
                    ends = ends.compress(bloom_filter.may_hold(ngram_keys[ends]))
                keys.append(ngram_keys[ends])
                counts.append(np.diff(np.searchsorted(ends, bounds)))
            keys = np.concatenate(keys)
            counts = np.concatenate(counts)
            row_ids = np.tile(row_ids, n_levels)
            shard_keys = keys
            if hot:
                salts = splitmix64(row_ids.view(np.uint64)).view(np.int64)
                shard_keys = np.where(np.isin(keys, hot), salts.repeat(counts), keys)
            bucket_offsets = (
                np.searchsorted(blocks, row_ids // _BLOCK_ROWS) * part.shards
            )
            buckets = bucket_offsets.repeat(counts) + fast_mod(shard_keys, part.shards)
            yield buckets.astype(np.int32), keys, (row_ids % _BLOCK_ROWS).astype(
                np.uint16
            ).repeat(counts)

    def build_requests(batch: pa.RecordBatch) -> dict:
        blocks = np.unique(batch["row"].to_numpy() // _BLOCK_ROWS)
        buckets, keys, row_offsets = map(
            np.concatenate, zip(*iter_rare_keys(batch, blocks), strict=True)
        )
        used_buckets, fields = parcels(buckets, key=keys, place=row_offsets)
        return {
            "shard": used_buckets % part.shards,
            "block": blocks[used_buckets // part.shards],
            **fields,
        }

    def iter_matches(
        requests: pa.Table, blocks: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the block index, row offset and entry index of each requested key found in ``keys``."""
        index = pd.Index(keys)
        shift = np.uint64(60 - len(keys).bit_length())
        # Most requested keys have no entry. A bitmap rejects those much faster than an index lookup.
        bitmap = np.zeros(1 << 64 - int(shift), bool)
        bitmap[(keys.view(np.uint64) * _MIXER >> shift).view(np.int64)] = True
        for row_slice in chunk_slices(requests["key"], 8 * _PIECE_KEYS):
            chunk = requests[row_slice]
            lookup_keys = unpack_groups(chunk["key"], np.int64)
            bounds = group_offsets(pc.binary_length(chunk["key"]).to_numpy() // 8)
            candidates = np.flatnonzero(
                bitmap.take(
                    (lookup_keys.view(np.uint64) * _MIXER >> shift).view(np.int64)
                )
            )
            entry_idx = index.get_indexer(lookup_keys[candidates])
            matches = candidates.compress(entry_idx >= 0)
            block_idx = np.searchsorted(blocks, chunk["block"].to_numpy()).repeat(
                np.diff(np.searchsorted(matches, bounds))
            )
            yield block_idx, unpack_groups(chunk["place"], np.uint16)[
                matches
            ], entry_idx.compress(entry_idx >= 0)

    def look_up_entries(requests: pa.Table, entries: pa.Table) -> pa.Table:
        blocks = np.unique(requests["block"].to_numpy())
        matches = iter_matches(requests, blocks, entries["key"].to_numpy())
        block_idx, row_offsets, entry_idx = map(
            np.concatenate, zip(*matches, strict=True)
        )
        values = {
            name: entries[name].to_numpy()[entry_idx] for name in ("count", "gain")
        }
        used_block_idx, fields = parcels(block_idx, place=row_offsets, **values)
        return pa.table({"block": blocks[used_block_idx], **fields})

    def aggregate_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_seen = np.zeros(_BLOCK_ROWS, np.int64)
        log_count_sums = np.zeros(_BLOCK_ROWS)
        gain = np.zeros(_BLOCK_ROWS)
        for batch in batches:
            row_offsets = unpack_groups(batch["place"], np.uint16)
            counts = unpack_groups(batch["count"], np.int64)
            np.add.at(n_seen, row_offsets[counts > 0], 1)
            np.add.at(
                log_count_sums,
                row_offsets[counts > 0],
                np.log10(counts[counts > 0] + 1),
            )
            np.add.at(gain, row_offsets, unpack_groups(batch["gain"], np.float64))
        nonzero = np.flatnonzero((n_seen > 0) | (gain != 0))
        row_ids = batch["block"][0].as_py() * _BLOCK_ROWS + nonzero
        yield pa.record_batch(
            {
                "row": row_ids,
                "n_seen": n_seen[nonzero],
                "seen": log_count_sums[nonzero],
                "rare_gain": gain[nonzero],
            }
        )

    shard = pmod("key", part.shards).cast("int")
    if hot:
        all_shards = sequence(lit(0), lit(part.shards - 1))
        shard = explode(when(col("key").isin(hot), all_shards).otherwise(array(shard)))
    entries = range_entries.select(
        shard.alias("shard"),
        "key",
        when(col("level") == 0, col("count")).otherwise(0).alias("count"),
        "gain",
    )
    texts = walked.select("row", "text", "uncoded", "depths")
    requests_by_shard = part.by_shard(
        expand(
            texts,
            build_requests,
            "shard int, block long, key binary, place binary",
            _CODED_BYTES,
        )
    )
    cogrouped = requests_by_shard.cogroup(part.by_shard(entries))
    by_block = cogrouped.applyInArrow(
        look_up_entries, "block long, place binary, count binary, gain binary"
    ).groupBy("block")
    return by_block.applyInArrow(
        aggregate_block, "row long, n_seen long, seen double, rare_gain double"
    )


def _score_frequent_entries(
    levels: list[pd.Index],
    root_counts: np.ndarray,
    gains: list,
    common: pd.Index,
    texts: pa.Array,
) -> pa.Array:
    """Sum the scores of each text's frequent entries, count its candidate rare keys, and encode the text.

    The suffix of a frequent entry is also frequent, so traversal back from a token stops at the first n-gram that
    is not. A token's depth is the number of levels matched. Only longer n-grams still need a lookup.
    """
    tokens, bounds = _tokenize(texts)
    gain = np.zeros(len(texts))
    log_count_sums = np.zeros(len(texts))
    depths = np.zeros(len(tokens), _depth_dtype(len(levels)))
    n_rare = np.zeros((len(levels), len(texts)), np.int64)
    sampled_ends, sampled_keys = [], []
    for level, (keys, is_valid) in enumerate(
        _sequence_keys(tokens, bounds, len(levels))
    ):
        matches = np.flatnonzero(is_valid & (depths == level))
        entry_idx = levels[level].get_indexer(keys[matches])
        matches = matches.compress(entry_idx >= 0)
        entry_idx = entry_idx.compress(entry_idx >= 0)
        depths[matches], match_bounds = level + 1, np.searchsorted(matches, bounds)
        gain += sum_by_group(gains[level][entry_idx], match_bounds)
        if not level:
            log_count_sums += sum_by_group(
                np.log10(root_counts[entry_idx] + 1), match_bounds
            )
        rare_ends = np.flatnonzero(is_valid & (depths <= level))
        sampled_ends.append(rare_ends[(-1 - n_rare.sum()) % _NOTE_EVERY :: _NOTE_EVERY])
        sampled_keys.append(keys[sampled_ends[-1]])
        n_rare[level] = np.diff(np.searchsorted(rare_ends, bounds))
    sampled_ends = np.concatenate(sampled_ends)
    sampled_keys = np.concatenate(sampled_keys)
    return to_struct_array(
        n_tokens=np.diff(bounds),
        n_frequent=sum_by_group(depths > 0, bounds),
        frequent=log_count_sums,
        gain=gain,
        n_rare=n_rare.sum(axis=0),
        n_sieved=n_rare[_SIEVED_LEVEL:].sum(axis=0),
        noted=to_list_array(
            np.diff(np.searchsorted(np.sort(sampled_ends), bounds)),
            sampled_keys[np.argsort(sampled_ends)],
        ),
        **_encode_tokens(tokens, bounds, common),
        depths=pack_groups(np.diff(bounds), depths),
    )


def _depth_dtype(levels: int) -> np.dtype:
    return np.min_scalar_type(levels)


def _build_vocabulary(keys: np.ndarray, counts: np.ndarray) -> pd.Index:
    """Index the most frequent tokens for dictionary encoding. A token's code is its position in the index."""
    return pd.Index(keys[np.argsort(-counts)[:_NO_CODE]])


def _encode_tokens(
    tokens: np.ndarray, bounds: np.ndarray, common: pd.Index
) -> dict[str, pa.Array]:
    """Dictionary-encode each text's tokens. The result is smaller than the text and much faster to read back."""
    codes = common.get_indexer(tokens).astype(np.uint16)
    is_uncoded = codes == _NO_CODE
    return {
        "text": pack_groups(np.diff(bounds), codes),
        "uncoded": pack_groups(sum_by_group(is_uncoded, bounds), tokens[is_uncoded]),
    }


def _decode_tokens(
    batch: pa.RecordBatch, common: pd.Index
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Decode texts in chunks, yielding each chunk's rows, token keys and per-text token offsets."""
    keys_by_code = np.pad(common.to_numpy(), (0, _NO_CODE + 1 - len(common)))
    bounds = group_offsets(pc.binary_length(batch["text"]).to_numpy() // 2)
    for row_slice in chunk_slices(batch["text"], 2 * _PIECE_KEYS):
        chunk = batch[row_slice]
        codes = unpack_groups(chunk["text"], np.uint16)
        tokens = keys_by_code.take(codes)
        tokens[np.flatnonzero(codes == _NO_CODE)] = unpack_groups(
            chunk["uncoded"], np.int64
        )
        yield chunk, tokens, bounds[row_slice.start : row_slice.stop + 1] - bounds[
            row_slice.start
        ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all tokens and the per-text token offsets."""
    words = Words.spaced(pc.ascii_lower(texts))
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], _END
    ), group_offsets(words.counts + 1)


def _sequence_keys(
    tokens: np.ndarray, bounds: np.ndarray, levels: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level, yield the key of the n-gram ending at each token and whether it lies within a single text."""
    keys = tokens
    is_valid = np.ones(len(tokens), bool)
    for level in range(levels):
        if level:
            prev_keys = keys
            keys = np.empty_like(keys)
            is_valid = is_valid.copy()
            keys[:1] = _END
            _combine_hashes(prev_keys[:-1], prev_keys[1:], out=keys[1:])
            incomplete_ends = bounds[:-1] + (level - 1)
            is_valid[incomplete_ends[incomplete_ends < bounds[1:]]] = False
        yield keys, is_valid


def _combine_hashes(
    contexts: np.ndarray, suffixes: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute each n-gram's key from the keys of its overlapping context and suffix.

    The function is bijective in each input and both are already hashes, so one mixing round is enough.
    """
    mixed = contexts.view(np.uint64) >> np.uint64(29)
    mixed ^= contexts.view(np.uint64)
    mixed *= _MIXER
    return np.add(mixed.view(np.int64), suffixes, out=out)
