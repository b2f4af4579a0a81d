"""Test helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platebook.schemas import Table
from platebook.sources.warehouse import Warehouse

SIGHTING_COLUMNS = "plate_key long, location_key long, log_id long, second long"

at = datetime.fromisoformat


def to_epoch_seconds(iso_timestamp: str) -> int:
    return int((at(iso_timestamp) - datetime(1970, 1, 1)).total_seconds())


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_rows(warehouse: Warehouse, table: Table, rows: Iterable[Sequence]) -> None:
    with warehouse.change() as transaction:
        transaction.append(table, make_df(warehouse.spark, table, rows))


def list_data_files(warehouse: Warehouse) -> set[Path]:
    """Return all Parquet files under the warehouse root, including those no table references."""
    return set(Path(warehouse.root.uri.removeprefix("file:")).rglob("*.parquet"))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, rounding floats to remove floating-point noise."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    rows = [
        tuple(round(x, 9) if isinstance(x, float) else x for x in row)
        for row in zip(*values, strict=True)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the snapshot."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame and the DuckDB query have the same columns, types and rows, including duplicates."""
    connection = connect_duckdb(data_dir)
    actual = connection.from_arrow(df.toArrow())
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert actual.types == expected.types
    assert Counter(collect_sorted_rows(actual.to_arrow_table())) == Counter(
        collect_sorted_rows(expected.to_arrow_table())
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
