r"""Lossless CSV export and import of raw logs.

The dialect follows common database dumps: null is ``\N``, and backslashes, line breaks and NULs in
strings are backslash-escaped. Every record is therefore a single line, so Spark can split a dump of
any size across tasks, and no string can be mistaken for null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    raise_error,
    replace,
    split,
    transform,
    when,
)

from platebook.schemas import RAW_LOGS, STRING

_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

_TEXT_COLUMNS = [field.name for field in RAW_LOGS.schema if field.dataType == STRING]
_REQUIRED_COLUMNS = ("id", "image", "created_at")


def write_dump(raw_logs_df: DataFrame, path: str) -> None:
    """Write raw logs to a new directory of CSV files."""
    escaped_cols = {name: _escape(col(name)) for name in _TEXT_COLUMNS}
    RAW_LOGS.conform(raw_logs_df).withColumns(escaped_cols).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV dump. The job fails if the header or any record does not match the raw log schema."""
    reader = spark.read.schema(RAW_LOGS.schema).options(
        mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )
    return (
        reader.csv(path)
        .withColumns({name: _unescape(col(name)) for name in _TEXT_COLUMNS})
        .withColumns({name: _require_not_null(name) for name in _REQUIRED_COLUMNS})
    )


def _escape(text: Column) -> Column:
    text = replace(text, lit("\\"), lit("\\\\"))
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape(text: Column) -> Column:
    """Decode escapes, splitting on escaped backslashes first so they cannot start another escape sequence."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    unescaped = array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")
    return when(text.contains("\\"), unescaped).otherwise(text)


def _require_not_null(name: str) -> Column:
    return coalesce(col(name), raise_error(lit(f"A record of the dump has no {name}.")))
