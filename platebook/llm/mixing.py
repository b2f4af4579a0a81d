"""Mix sources to target weights by hash-threshold sampling, using only DataFrame functions.

Each source is repeated for as many full epochs as its target allows. To fill the remainder, a document is sampled
once more if the hash of its id is below its source's threshold. The threshold is found by summing word counts by
source and hash bucket, then subdividing only the bucket where the running total reaches the target, until it
contains a single hash. Documents are never sorted or shuffled, and a source misses its target by at most half a
document. Mixes are nested: with the same seed, a larger budget yields a superset of a smaller one.

Null is treated as a separate source. Texts that are null or have no words have size 0 and are sampled by hash like
any other; a source with no words is excluded. Rows with the same id, including null, share a hash and are sampled
together. A document is excluded if including it would miss the target by the same amount. An empty corpus produces
an empty result, and texts are counted in full regardless of length. Extra columns of any name are preserved unless
an output column overwrites them.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from platebook.llm.columns import unique_column_name, word_count
from platebook.llm.steps import store
from platebook.operators.joins import lookup
from platebook.operators.numbering import with_row_number

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source (0 if unlisted), or a sequence assigned round-robin to sources in code point order, null last."""

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12
_PLAN_KEYS = ["key", "mix"]


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words. The result is reusable across plans."""
    return store(docs.select("doc_id", "source", word_count().alias("size")))


def plan_mix(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Build a sampling plan for ``with_sample_counts`` and ``mix``, with one row per source in ``sizes``.

    Allocates ``budget`` times the total word count across sources by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed among the others.
    """
    return plan_nested_mixes(sizes, weights, [budget], max_epochs, seed)[0]


def plan_nested_mixes(
    sizes: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    max_epochs: float,
    seed: int = 0,
) -> list[DataFrame]:
    """Return the ``plan_mix`` result for each budget, sharing the same few passes over ``sizes``."""
    hashed_docs = sizes.select(
        _source_key().alias("key"), _sample_hash(lit(seed)).alias("draw"), "size"
    )
    histogram = store(
        _histogram(hashed_docs, ["key"], _SAMPLE_HASH_BITS - _BUCKET_BITS)
    )
    sources = _with_weights(
        histogram.groupBy("key").agg(F.sum("size").alias("source_size")), weights
    )
    targets = posexplode(
        array(*(_target_size(sources, budget, max_epochs) for budget in budgets))
    )
    size = col("source_size")
    target = col("target")
    remainder = col("wanted")
    source_targets = (
        sources.select("key", size, targets.alias("mix", "target"))
        .withColumn("epochs", coalesce(floor(try_divide(target, size)), lit(0)))
        .withColumn("wanted", least(target - col("epochs") * size, size))
    )
    plans = store(_find_cutoff_buckets(source_targets.join(histogram, "key")))
    for shift in range(_SAMPLE_HASH_BITS - 2 * _BUCKET_BITS, -1, -_BUCKET_BITS):
        if plans.filter(col("low") < col("high")).isEmpty():
            break
        cutoff_docs = lookup(
            hashed_docs, plans.select(*_PLAN_KEYS, "low", "high"), "key", "inner"
        ).filter("draw BETWEEN low AND high")
        plans = store(
            _find_cutoff_buckets(
                plans.select(source_targets.columns).join(
                    _histogram(cutoff_docs, _PLAN_KEYS, shift), _PLAN_KEYS
                )
            )
        )
    threshold = when(
        remainder > 0, col("low") + (2 * remainder > col("size")).cast("long")
    ).otherwise(0)
    output_cols = (
        "key",
        size,
        target,
        "epochs",
        threshold.alias("threshold"),
        lit(seed).alias("seed"),
    )
    return [
        plans.filter(col("mix") == mix_index).select(*output_cols)
        for mix_index in range(len(budgets))
    ]


def with_sample_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each row's source, and the number of ``copies`` to sample."""
    aliases = {
        name: unique_column_name(docs, f"planned_{name}") for name in plan.columns
    }
    plan_cols = {name: col(alias) for name, alias in aliases.items()}
    copies = plan_cols["epochs"] + (
        _sample_hash(plan_cols["seed"]) < plan_cols["threshold"]
    ).cast("long")
    return (
        lookup(
            docs.withColumn(aliases["key"], _source_key()),
            plan.withColumnsRenamed(aliases),
            aliases["key"],
        )
        .withColumns({name: plan_cols[name] for name in ("source_size", "target")})
        .withColumn("copies", coalesce(copies, lit(0)))
        .drop(*aliases.values())
    )


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus: one row per sampled copy of a document, with a zero-based ``epoch``."""
    sampled = with_sample_counts(
        docs.select("doc_id", "source", struct("*").alias("row")), plan
    ).filter("copies > 0")
    exploded = sampled.select(
        "row", explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    )
    return exploded.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def _source_key(source: Column | str = "source") -> Column:
    """Encode the source name as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("0"), source), lit("1"))


def _sample_hash(seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, "doc_id"), 64 - _SAMPLE_HASH_BITS)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = (
            (_source_key(lit(source)), lit(float(weight)))
            for source, weight in weights.items()
        )
        return store(
            sources.withColumn(
                "weight", coalesce(create_map(*chain(*pairs))[col("key")], lit(0.0))
            )
        )
    round_robin_weight = lit([float(weight) for weight in weights])[
        col("turn") % len(weights)
    ]
    return with_row_number(sources, ["key"], "turn", after=-1).withColumn(
        "weight", round_robin_weight
    )


def _target_size(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute source targets by water-filling: raise the words per unit weight until no more sources hit the cap."""
    size = col("source_size")
    weight = col("weight")
    capacity, level = float(max_epochs) * size, 0.0
    while True:
        is_capped = level * weight >= capacity
        remaining_budget = budget * F.sum(size) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return least(level * weight, capacity)
        level = next_level


def _histogram(hashed_docs: DataFrame, keys: list[str], shift: int) -> DataFrame:
    """Aggregate the total ``size`` and the ``low`` and ``high`` sample hash by ``keys`` and hash bucket."""
    buckets = hashed_docs.groupBy(*keys, shiftright("draw", shift).alias("bucket"))
    return buckets.agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )


def _find_cutoff_buckets(buckets: DataFrame) -> DataFrame:
    """Find the first bucket to reach the target per source and mix, and the words still ``wanted`` from it."""
    # Window partitions stay small: a source has a bounded number of buckets regardless of its document count.
    bucket_window = Window.partitionBy(*_PLAN_KEYS).orderBy("bucket")
    return (
        buckets.withColumn("reached", F.sum("size").over(bucket_window))
        .filter(col("reached") >= col("wanted"))
        .withColumn("place", row_number().over(bucket_window))
        .filter(col("place") == 1)
        .withColumn("wanted", col("wanted") - (col("reached") - col("size")))
        .drop("bucket", "reached", "place")
    )
