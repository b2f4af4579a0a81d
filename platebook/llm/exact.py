"""Exact deduplication by two-pass Bloom filtering, using only DataFrame functions.

The first pass builds a Bloom filter of potentially duplicated hashes. The second pass shuffles and compares only
the rows that match the filter; all other rows skip the shuffle.

Texts are duplicates if they are identical after removing whitespace, so null, empty and blank texts form one group.
Each group keeps the row with the longest original text, breaking ties by smallest id, nulls last. If rows still
tie, as fully identical rows do, exactly one is kept. An empty corpus produces an empty result, and texts are
hashed in full regardless of length. Extra columns may have any name.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from platebook.llm.bloom import MAX_WORDS, BloomFilter
from platebook.llm.columns import text_or_empty
from platebook.llm.steps import store
from platebook.llm.words import WHITE_SPACE
from platebook.operators.joins import lookup


def find_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``."""
    # Materialize the row ids before they are used, so a task retry cannot change them.
    rank = struct(*_dedup_order(), monotonically_increasing_id().alias("row"))
    digests = store(docs.select(_text_digest().alias("digest"), rank.alias("rank")))
    digest = col("digest")
    unique_rows, candidates = BloomFilter.of_repeated_keys(
        digests, digest, max_filter_words
    ).split(digests, digest)
    min_rank = F.min("rank")
    groups = candidates.groupBy("digest").agg(
        min_rank["doc_id"], min_rank["row"], count("*")
    )
    groups = store(groups.toDF("digest", "keep_id", "keep_row", "group_size"))
    return (
        lookup(candidates, groups, "digest", "inner")
        .union(unique_rows.select("digest", "rank", "rank.doc_id", "rank.row", lit(1)))
        .select(
            "rank.doc_id",
            "keep_id",
            "group_size",
            (col("rank.row") == col("keep_row")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate rows by text, preserving all columns."""
    digests = store(docs.select(_text_digest().alias("digest")))
    duplicate_filter = BloomFilter.of_repeated_keys(
        digests, col("digest"), max_filter_words
    )
    unique_rows, candidates = duplicate_filter.split(docs, _text_digest())
    ranked = candidates.select(
        _text_digest(), struct(*_dedup_order()), struct("*")
    ).toDF("digest", "rank", "row")
    return unique_rows.union(
        ranked.groupBy("digest").agg(min_by("row", "rank").alias("row")).select("row.*")
    )


def _text_digest() -> Column:
    normalized_text = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )
    return unhex(sha2(normalized_text, 256))


def _dedup_order() -> list[Column]:
    """Return the sort keys for a duplicate group; the first row in this order is kept."""
    return [
        (-length(text_or_empty())).alias("brevity"),
        isnull("doc_id").alias("nameless"),
        col("doc_id"),
    ]
