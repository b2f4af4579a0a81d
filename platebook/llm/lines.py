"""Line deduplication with a log-template tree: remove boilerplate even when some of its fields vary.

Lines are parsed like log messages (He et al., "Drain", 2017). Tokens containing a digit are masked, and a
fixed-depth tree routes each line by its token count and leading tokens. Within a leaf, a token is constant
if many documents have it at that position, and variable otherwise. A line's template is its constant tokens.
Using counts instead of comparing lines sequentially makes the templates independent of row order and
lets a skewed leaf be distributed across many tasks.

Identical texts, including duplicate rows, count as one document; document-level deduplication is out of scope.
Null texts stay null, and blank lines are always kept. A text with every line removed becomes empty. Ids only
determine which document comes first, with nulls last. An empty corpus produces an empty result, and texts and lines
are never truncated. Tokens are compared by 64-bit hashes. Extra columns of any name are preserved unless an
output column overwrites them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from platebook.llm.batches import expand
from platebook.llm.bloom import BloomFilter
from platebook.llm.columns import document_key, let, unique_column_name
from platebook.llm.steps import join_results, store
from platebook.llm.words import (
    Words,
    to_list_array,
    group_indices,
    positions_in_group,
    splitmix64,
    sum_by_group,
)
from platebook.operators.joins import lookup

MIN_DOCUMENTS = 10

_LINES_SCHEMA = (
    "key struct<doc_id long, text_hash long>, line int, leaf long, shape long"
)
_SHAPES_SCHEMA = "leaf long, shape long, fields array<long>"


def remove_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = 2,
    similarity: float = 0.6,
    keep_first: bool = False,
) -> DataFrame:
    """Remove from each ``text`` the lines whose template occurs in at least ``min_documents`` documents.

    Adds ``removed_lines``, their zero-based line numbers. ``similarity`` is the minimum fraction of a template's
    tokens that must be constant or masked. With ``keep_first``, each template is kept in the document with the
    smallest id, so one copy of a text with many near duplicates is retained.
    """
    texts = docs.select(document_key().alias("key"), "text")
    lines = store(expand(texts, partial(_extract_lines, leading_tokens), _LINES_SCHEMA))
    shapes = store(
        lines.groupBy("leaf", "shape").agg(
            count_distinct("key.text_hash").alias("documents")
        )
    )
    templates = store(
        _mine_templates(texts, shapes, min_documents, leading_tokens, similarity)
    )
    matched_lines = store(
        lookup(lines, templates, "shape", "inner").select("key", "line", "template")
    )
    template_docs = matched_lines.groupBy("template", "key.text_hash").agg(
        F.min("key.doc_id").alias("first_id")
    )
    template_counts = template_docs.groupBy("template").agg(
        count("*").alias("documents"), F.min("first_id").alias("first_id")
    )
    lines_to_remove = lookup(
        matched_lines,
        store(template_counts.filter(col("documents") >= min_documents)),
        "template",
        "inner",
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            ~col("key.doc_id").eqNullSafe(col("first_id"))
        )
    lines_col = unique_column_name(docs, "lines")
    cleaned_text = when(isnull(lines_col), col("text")).otherwise(
        _remove_lines(col("text"), col(lines_col))
    )
    return (
        join_results(
            docs,
            document_key(),
            store(
                lines_to_remove.groupBy("key").agg(collect_set("line").alias("lines"))
            ),
            lines_col,
        )
        .withColumns(
            {
                "text": cleaned_text,
                "removed_lines": sort_array(coalesce(lines_col, array())),
            }
        )
        .drop(lines_col)
    )


def _mine_templates(
    texts: DataFrame,
    shapes: DataFrame,
    min_documents: int,
    leading_tokens: int,
    similarity: float,
) -> DataFrame:
    """Return the ``template`` of each potentially recurring ``shape`` (masked line).

    Tokens are only fetched for leaves with enough documents and more than one shape.
    """
    leaves = shapes.groupBy("leaf").agg(
        ((F.sum("documents") >= min_documents) & (count("*") > 1)).alias("mixed")
    )
    leaf_filter = BloomFilter.of_keys(store(leaves.filter("mixed")), col("leaf"))
    _, candidate_shapes = leaf_filter.split(
        expand(
            texts.select("text"),
            partial(_extract_shapes, leading_tokens),
            _SHAPES_SCHEMA,
        ),
        col("leaf"),
    )
    tokenised = store(
        candidate_shapes.dropDuplicates(["leaf", "shape"]).join(
            shapes, ["leaf", "shape"]
        )
    )
    num_fields = size("fields")
    # All lines in a leaf share their leading tokens, so those alone are not enough to form a template.
    min_fields = least(
        num_fields, greatest(ceil(similarity * num_fields), lit(leading_tokens + 1))
    ).cast("int")
    fields = tokenised.select(
        "shape",
        "documents",
        min_fields.alias("needed"),
        explode("fields").alias("field"),
    )
    field_support = fields.groupBy("field").agg(F.sum("documents").alias("support"))
    shape_templates = (
        lookup(
            fields,
            store(field_support.filter(col("support") >= min_documents)),
            "field",
            "inner",
        )
        .groupBy("shape", "needed")
        .agg(
            sort_array(collect_list(struct("support", "field")), asc=False).alias(
                "frequent"
            )
        )
        .filter(size("frequent") >= col("needed"))
        .select(
            "shape",
            _hash_constant_fields(col("frequent"), col("needed")).alias("template"),
        )
    )
    return (
        shapes.join(shape_templates, "shape", "left")
        .filter(isnotnull("template") | (col("documents") >= min_documents))
        .select("shape", coalesce("template", "shape").alias("template"))
    )


def _hash_constant_fields(frequent_fields: Column, min_fields: Column) -> Column:
    """Hash a line's top ``min_fields`` fields by support, plus any with over half the lowest support among those."""

    def hash_fields(cutoff_support: Column) -> Column:
        return xxhash64(
            sort_array(
                F.filter(
                    frequent_fields, lambda field: 2 * field["support"] > cutoff_support
                )["field"]
            )
        )

    return let(element_at(frequent_fields, min_fields)["support"], hash_fields)


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)


def _extract_lines(leading_tokens: int, docs: pa.RecordBatch) -> dict:
    """Return the document key, line number, leaf and shape of each non-blank line."""
    line_counts, token_counts, leaves, shapes, _ = _parse_lines(
        docs["text"], leading_tokens
    )
    has_tokens = token_counts > 0
    location = {
        "key": docs["key"].take(group_indices(line_counts)[has_tokens]),
        "line": positions_in_group(line_counts)[has_tokens].astype(np.int32),
    }
    return location | {"leaf": leaves[has_tokens], "shape": shapes[has_tokens]}


def _extract_shapes(leading_tokens: int, docs: pa.RecordBatch) -> dict:
    """Return each distinct shape with its fields, where a field is a hash of the leaf, position and token."""
    _, token_counts, leaves, shapes, positional_hashes = _parse_lines(
        docs["text"], leading_tokens
    )
    _, first_indices = np.unique(shapes, return_index=True)
    fields = to_list_array(
        token_counts, positional_hashes ^ np.repeat(leaves, token_counts)
    )
    return {
        "leaf": leaves[first_indices],
        "shape": shapes[first_indices],
        "fields": fields.take(first_indices),
    }


def _parse_lines(texts: pa.Array, leading_tokens: int) -> tuple[np.ndarray, ...]:
    """Return each text's line count; each line's token count, leaf and shape; and each token's positional hash."""
    words = Words.spaced(texts)
    line_ends = np.flatnonzero(words.raw == ord("\n"))
    offsets = np.insert(np.searchsorted(words.starts, line_ends), 0, 0)
    token_counts = np.diff(offsets)
    token_hashes = words.hashes()
    digit_positions = np.flatnonzero((words.raw >= ord("0")) & (words.raw <= ord("9")))
    has_digit = np.zeros(len(token_hashes), bool)
    has_digit[np.searchsorted(words.ends, digit_positions)] = True
    # Leave all-numeric lines unmasked: they are data, and only exact duplicates count as boilerplate.
    token_hashes[
        has_digit
        & np.repeat(sum_by_group(has_digit, offsets) < token_counts, token_counts)
    ] = 0
    positions = positions_in_group(token_counts)
    positional_hashes = splitmix64(token_hashes + (positions + 1).view(np.uint64)).view(
        np.int64
    )
    leaves = (
        sum_by_group(positional_hashes * (positions < leading_tokens), offsets)
        + token_counts
    )
    return (
        np.diff(np.searchsorted(line_ends, words.offsets)),
        token_counts,
        leaves,
        sum_by_group(positional_hashes, offsets),
        positional_hashes,
    )
