"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni nu ta ti tu",
    "bb": "sch ver ung ber ge ein zu rü öl ach",
    "cc": "eau oi é que ille ou ç ain ette re",
    "dd": "жи ло ва ст ник про да ый",
}

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    key row word bits hashed record found lines intervals digest rank count size score copies target fingerprint
    root secrets leaks removed n_removed removed_lines n_tokens rare label toxic ambiguous epoch planned_key a.b
""".split()

BLANK_TEXTS = [None, "", " \t\r\n\v\f "]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame from the rows, adding ``CONFLICTING_COLUMNS`` set to the sentinel ``own``."""
    extra_columns = (lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    return make_df(spark, schema, rows).repartition(3).select("*", *extra_columns)


def collect_checked_records(df: DataFrame, *overwritten_columns: str) -> list[dict]:
    """Collect the rows, asserting that each conflicting column appears once, unchanged unless listed as overwritten."""
    assert sorted(name for name in df.columns if name in CONFLICTING_COLUMNS) == sorted(
        CONFLICTING_COLUMNS
    )
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == "own"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
    return rows


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def to_sorted_tuples(rows: Iterable[dict], *column_names: str) -> list[tuple]:
    return in_order(tuple(row[name] for name in column_names) for row in rows)
