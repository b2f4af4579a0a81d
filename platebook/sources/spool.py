"""Readers for camera spool files: capture request records, JSON Lines and uploaded images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
)

from platebook.operators.numbering import with_row_number
from platebook.schemas import CAPTURE_FILES, CAPTURE_LINES, CAPTURES

_UPLOAD_PATH_PATTERN = r"([^/]+)/(\d+)\.[^/]*$"


def read_captures(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read capture requests from Parquet, ORC, JSON or CSV (with a header). Malformed records fail the job."""
    reader = spark.read.format(file_format).schema(CAPTURES.schema)
    return reader.options(
        header=True, enforceSchema=False, mode="FAILFAST", timeZone="UTC"
    ).load(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as unparsed text, numbering the lines by file path and position."""
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("spool_file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("body"),
    )
    return CAPTURE_LINES.conform(
        with_row_number(lines_df, ["spool_file", "block", "place"], "line_id")
    )


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read files matching ``<path>/<capture_id>/<seq>.<ext>`` as binary. Other files are ignored."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    non_empty_df = _parse_upload_path(
        files_df.select("_metadata.file_path", "modificationTime", "content")
    )
    # Spark lists zero-byte files but returns no rows for them, and empty uploads must still be included.
    listed_df = _parse_upload_path(_list_input_files(files_df))
    empty_files_df = listed_df.join(non_empty_df, "path", "left_anti").withColumn(
        "content", lit(b"")
    )
    uploads_df = non_empty_df.unionByName(empty_files_df, allowMissingColumns=True)
    return CAPTURE_FILES.conform(
        uploads_df.withColumnRenamed("modificationTime", "uploaded_at")
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file in a scan's file index, without copying the list to Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).toDF("file_path")


def _parse_upload_path(files_df: DataFrame) -> DataFrame:
    path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    groups = enumerate(("path", "capture_id", "seq"))
    matched_df = files_df.filter(path.rlike(_UPLOAD_PATH_PATTERN))
    return matched_df.withColumns(
        {
            name: regexp_extract(path, _UPLOAD_PATH_PATTERN, index)
            for index, name in groups
        }
    )
