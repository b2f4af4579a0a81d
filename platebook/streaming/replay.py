"""Replay stored tables through a streaming job, to backfill it or to test restart recovery."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from platebook.schemas import Table
from platebook.sources.scratch import new_scratch_path
from platebook.streaming.batches import read_parquet_stream


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int = 3
) -> list[DataFrame]:
    """Split all rows into roughly equal batches by quantiles of the numeric ``order_col``. Nulls come first."""
    boundaries = df.agg(
        percentile_approx(
            order_col, [index / num_batches for index in range(1, num_batches)]
        )
    ).first()[0]
    above_boundary = [
        lit(True),
        *(
            order_col.isNotNull() & (order_col > boundary)
            for boundary in boundaries or []
        ),
        lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_boundary)
    ]


def replay(
    spark: SparkSession,
    batches_by_table: Mapping[Table, list[DataFrame]],
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Write each table's batches to a streaming source directory one at a time, running the job after each.

    ``start_query`` receives one stream per table. The job stops after every batch and resumes from its checkpoint.
    """
    source_dir = new_scratch_path(spark, "inbox")
    for index in range(max(map(len, batches_by_table.values()))):
        for table, batches in batches_by_table.items():
            if index < len(batches):
                batches[index].write.mode("append").parquet(
                    f"{source_dir}/{table.name}"
                )
        start_query(
            *(
                read_parquet_stream(spark, f"{source_dir}/{table.name}", table)
                for table in batches_by_table
            )
        ).awaitTermination()
