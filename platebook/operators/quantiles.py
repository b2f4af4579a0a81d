"""Exact quantiles for low-cardinality values, such as travel times in seconds."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count_as: str,
) -> DataFrame:
    """Compute each key's row count ``n`` and, for each quantile ``q``, the value at rank ``ceil(q * n)``.

    Rows are pre-aggregated into a histogram, so each window partition holds one row per distinct value.
    """
    key_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_reached", F.sum("_rows").over(key_window.orderBy(value_col)))
        .withColumn("_total", F.sum("_rows").over(key_window))
    )
    quantile_exprs = []
    for name, quantile in quantiles.items():
        reaches_rank = (
            col("_reached") * quantile.denominator >= col("_total") * quantile.numerator
        )
        quantile_exprs.append(F.min(when(reaches_rank, col(value_col))).alias(name))
    return histogram.groupBy(*keys).agg(F.sum("_rows").alias(count_as), *quantile_exprs)
