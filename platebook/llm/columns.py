"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    min_by,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count() -> Column:
    """Count the words in a document, returning 0 for a null text."""
    return size(split_words(text_or_empty())).cast("long")


def document_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def min_document_key(key_col: str) -> Column:
    """Return the document key with the smallest id in a group. Null ids sort last."""
    return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col))


def assign_fold(num_folds: int) -> Column:
    """Assign a document to one of ``num_folds`` folds by the CRC-32 of its id, which other tools can reproduce."""
    return crc32(col("doc_id").cast("string")) % num_folds


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it for each array element."""
    return transform(array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
