"""Look up and create the dimension members referenced by raw sightings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, min_by

from platebook.functions.text import fold
from platebook.operators.days import build_date_key_lookup
from platebook.operators.joins import lookup
from platebook.operators.numbering import with_row_number
from platebook.schemas import LOCATIONS, UNMATCHED_KEY, PLATES, Table
from platebook.sources.scratch import checkpoint


@dataclass(frozen=True)
class Dimension:
    """A dimension populated from the raw log: its source column, table, surrogate key and label column."""

    source: str
    table: Table
    key: str
    label: str


PLATE = Dimension("plate", PLATES, "plate_key", "plate_number")
LOCATION = Dimension("location", LOCATIONS, "location_key", "location_id")
DIMENSIONS = (LOCATION, PLATE)
"""Dimensions in lookup order. The one that may require a shuffle comes last."""


def with_date_key(
    df: DataFrame, calendar: DataFrame, moment: str = "created_at"
) -> DataFrame:
    """Add the ``date_key`` for timestamp column ``moment``, or ``UNMATCHED_KEY``. The calendar is never extended."""
    return (
        df.withColumn("full_date", col(moment).cast("date"))
        .join(build_date_key_lookup(calendar), "full_date", "left")
        .drop("full_date")
        .fillna({"date_key": UNMATCHED_KEY})
    )


def distinct_spellings(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each distinct non-null spelling with its minimum ``id`` and normalized (``folded``) form.

    All matching runs on these deduplicated values, so each string is normalized only once.
    """
    return (
        raw.filter(col(dimension.source).isNotNull())
        .groupBy(dimension.source)
        .agg(F.min("id").alias("id"))
        .withColumn("folded", fold(col(dimension.source)))
    )


def canonical_spellings(spellings: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per ``folded`` value, labelled with the spelling of its lowest-id row (``first_id``)."""
    return spellings.groupBy("folded").agg(
        min_by(dimension.source, "id").alias(dimension.label),
        F.min("id").alias("first_id"),
    )


def match_spellings(
    raw: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each distinct spelling in ``raw`` with the lowest matching member key, or null if unmatched.

    The dimension is scanned once and filtered to the batch's values before any shuffle, so a small batch
    never shuffles a large dimension.
    """
    spellings = checkpoint(distinct_spellings(raw, dimension))
    normalized_members = members.select(
        dimension.key, fold(col(dimension.label)).alias("folded")
    )
    min_keys = (
        lookup(normalized_members, spellings.select("folded"), "folded", "left_semi")
        .groupBy("folded")
        .agg(F.min(dimension.key).alias(dimension.key))
    )
    return checkpoint(spellings.join(min_keys, "folded", "left"))


def filter_unmatched(matched: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the spellings from :func:`match_spellings` that have no matching member."""
    return matched.filter(col(dimension.key).isNull()).drop(dimension.key)


def build_new_members(
    matched: DataFrame, dimension: Dimension, after_key: int
) -> DataFrame:
    """Build a member for each unmatched value, assigning surrogate keys from ``after_key + 1`` in label order."""
    new_values = canonical_spellings(filter_unmatched(matched, dimension), dimension)
    return with_row_number(new_values, [dimension.label], dimension.key, after_key)


def with_new_keys(
    matched: DataFrame, new_members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Fill the null keys from :func:`match_spellings` with those assigned by :func:`build_new_members`."""
    newly_keyed = filter_unmatched(matched, dimension).join(
        new_members.select("folded", dimension.key), "folded"
    )
    return matched.filter(col(dimension.key).isNotNull()).unionByName(newly_keyed)


def with_member_key(
    raw: DataFrame, matched: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add each row's dimension key, or ``UNMATCHED_KEY``, without dropping or duplicating rows.

    Rows are joined only to their own batch's spellings, which are often small enough to broadcast even
    when the dimension is not.
    """
    key_lookup = matched.select(dimension.source, dimension.key)
    return lookup(raw, key_lookup, dimension.source).fillna(
        {dimension.key: UNMATCHED_KEY}
    )


def unresolved(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows where any of the given key columns is ``UNMATCHED_KEY``."""
    return df.filter(array_contains(array(*keys), UNMATCHED_KEY))


def resolve_surviving_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each member key to the ``survivor`` key and label that lookups of its value resolve to.

    The survivor is the lowest key with the same normalized value, or ``UNMATCHED_KEY`` for a null label.
    """
    normalized_members = members.withColumn("folded", fold(col(dimension.label)))
    survivors = normalized_members.groupBy("folded").agg(
        F.min(dimension.key).alias("survivor"),
        min_by(dimension.label, dimension.key).alias(dimension.label),
    )
    matched = lookup(
        normalized_members.drop(dimension.label), checkpoint(survivors), "folded"
    )
    return matched.drop("folded").fillna({"survivor": UNMATCHED_KEY})
