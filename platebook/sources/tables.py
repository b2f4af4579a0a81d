"""Plain Parquet tables, stored as ``<base_dir>/<table name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platebook.schemas import Table


class RowCountError(RuntimeError):
    """Raised when a written table does not have the expected row count."""


def table_path(base_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{base_dir.rstrip('/')}/{table.name}.parquet"


def read_plain_table(spark: SparkSession, base_dir: str, table: Table) -> DataFrame:
    """Read a Parquet table using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(base_dir, table))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return table.conform(
        spark.range(0).limit(0).withColumns(dict.fromkeys(table.columns, lit(None)))
    )
