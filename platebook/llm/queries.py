"""Each corpus operator with its production settings, as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``benchmark.parquet`` (item_id,
text) and ``labels.parquet`` (doc_id, toxic). Every query returns one row per document. Queries that train a model
hold out one fold of the documents, so their results also show how well the model generalises.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from platebook.llm import (
    contamination,
    exact,
    language,
    lines,
    mixing,
    secrets,
    simhash,
    substrings,
    suffix_tree,
    toxicity,
)
from platebook.llm.columns import assign_fold, text_or_empty, split_words

MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir))
    sampled_words = (col("copies") * col("size")).alias("taken")
    sample_counts = mixing.with_sample_counts(
        sizes, mixing.plan_mix(sizes, **MIX_CONFIG)
    )
    return sample_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a suffix tree model and under its root-only baseline."""
    docs = read_table(spark, data_dir).select(
        "doc_id", (assign_fold(7) == 2).alias("held_out"), "text"
    )
    tree = suffix_tree.train_suffix_tree(docs.filter(~col("held_out")))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    scored = suffix_tree.score_texts(docs, tree)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each text."""
    docs = read_table(spark, data_dir).withColumn("held_out", assign_fold(5) == 0)
    predictions = language.with_language(
        docs, language.train_language_classifier(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    deduplicated = substrings.remove_repeated_passages(read_table(spark, data_dir))
    return deduplicated.withColumn("kept", split_words(text_or_empty())).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, place, words[place] AS word,
           CASE WHEN place + 49 <= len(words) THEN array_to_string(words[place:place + 49], ' ') END AS passage
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without its boilerplate lines, and the number of lines removed."""
    cleaned = lines.remove_recurring_lines(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id", size("removed_lines").cast("long").alias("n_removed"), "text"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and matching benchmark item ids."""
    flagged = contamination.with_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(sort_array("leaks.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return exact.find_duplicate_groups(read_table(spark, data_dir))


EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's secrets as ``kind:start:end``, with counts and a digest of the pattern-matched ones."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secrets.with_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERN_KINDS
        ),
        sha2(format_spans(filter_secrets(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity probability and its offending sentence spans as ``start:end``."""
    docs = read_table(spark, data_dir)
    held_out = (assign_fold(4) == 2).alias("held_out")
    model = toxicity.train_sentence_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    spans = array_join(
        transform("offending", lambda span: concat_ws(":", span["start"], span["end"])),
        ",",
    )
    scored = toxicity.with_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out, "score", "predicted", spans.alias("offending")
    )
