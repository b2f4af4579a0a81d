"""Pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` holds
the corpus tables. Every stage except the last preserves its input columns, including extra ones. Empty input
produces empty output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from platebook.llm import contamination, language, lines, mixing, simhash
from platebook.llm.columns import WORD
from platebook.llm.queries import MIX_CONFIG, read_table
from platebook.llm.steps import store
from platebook.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or cannot be confidently assigned a language found in ``lang``.

    Ties between languages count as ambiguous, and duplicate rows get the same result. A row's own ``lang`` may be
    null. If it is null in every row, there are no training labels and all rows are dropped.
    """
    return language.drop_ambiguous_language(
        docs, language.train_language_classifier(docs)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line only in the first document that contains it, and recompute ``n_chars``.

    Documents left without words, including null texts, are dropped. Duplicate rows get the same result, and null
    ids sort last.
    """
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    cleaned = lines.remove_recurring_lines(packed, keep_first=True).filter(
        col("text").rlike(WORD)
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates, duplicate rows or texts without words."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts never match, and ids are ignored."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row, with its ``epoch``, for each time a document is sampled into the mix.

    A null source is its own group, a null text has zero words, and rows with the same id are sampled together.
    """
    return mixing.mix(
        docs, mixing.plan_mix(mixing.compute_document_sizes(docs), **MIX_CONFIG)
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
