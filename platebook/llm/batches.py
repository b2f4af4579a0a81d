"""Apply vectorized functions to a text column in chunks of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from platebook.llm.columns import unique_column_name
from platebook.llm.words import group_offsets

CHUNK_BYTES = 1 << 20
"""Target chunk size, small enough for a chunk's intermediate arrays to fit in the CPU cache."""

BATCH_BYTES = 1 << 19
"""Arrow batch size limit. Spark's default is 64 MB, and every idle worker retains a few times that in memory."""


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split ``texts`` into chunks of about ``chunk_bytes``. A single text is never split."""
    offsets = group_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(offsets // chunk_bytes)) + 1
    return (slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)]))


def annotate(
    docs: DataFrame, func: Callable[..., pa.Array], schema_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl``. ``func`` maps an array of texts to an array of structs with that schema.

    If ``inputs`` are given, ``func`` receives them instead of the ``text`` column. The first must hold the texts.
    """

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[chunk] for array in arrays))
                for chunk in chunk_slices(arrays[0])
            ]
        )

    _limit_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    struct_col = unique_column_name(docs, "record")
    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    udf = arrow_udf(apply_in_chunks, schema).asNondeterministic()
    output_cols = {name: col(struct_col)[name] for name in schema.names}
    return (
        docs.withColumn(struct_col, udf(*inputs or ["text"]))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def expand(
    docs: DataFrame,
    make_rows: Callable[[pa.RecordBatch], dict],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map ``docs`` in chunks of about ``chunk_bytes``. ``make_rows`` returns the ``schema_ddl`` columns by name.

    Writing one chunk's output is interleaved with reading the next chunk. A worker that writes megabytes
    without reading fills its socket buffers in both directions, which can deadlock the connection.
    """

    def process_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combined = pa.concat_batches(buffer)
        for chunk in chunk_slices(combined["text"], 2 * chunk_bytes):
            rows = pa.table(make_rows(combined[chunk]))
            yield from rows.to_batches(len(rows) // len(buffer) + 1)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, pending_output = [], iter(())
        for batch in batches:
            buffer.append(batch)
            yield from islice(pending_output, 1)
            if sum(buffered.nbytes for buffered in buffer) >= chunk_bytes:
                yield from pending_output
                buffer, pending_output = [], process_buffer(buffer)
        yield from pending_output
        if buffer:
            yield from process_buffer(buffer)

    _limit_batch_size(docs.sparkSession)
    return docs.mapInArrow(process_partition, schema_ddl)


def _limit_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured. It is never reset, because evaluation is lazy."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)
