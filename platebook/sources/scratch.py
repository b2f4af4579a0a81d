"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory set in ``spark.checkpoint.dir``. Only a local session may
leave it unset, in which case a temporary directory is created and removed on process exit.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from platebook.session import preferring
from platebook.sources.folders import Folder

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, setting the checkpoint directory if needed."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="platebook-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. This is the cheapest way to persist a narrow or already aggregated result."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size
    statistics, which suits large results and iterative state.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "step"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each job's shuffle files are removed as soon as it finishes."""
    return preferring(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` that writes temporary tables and cleans up shuffle files.

    The tables go in a dedicated subdirectory, and only that subdirectory is deleted on exit.
    """
    scratch_dir = get_scratch_dir(spark)
    subdir = f"working-{uuid4().hex}"

    def materialize_temp(df: DataFrame) -> DataFrame:
        with eager_shuffle_cleanup(spark):
            return _write_and_read_back(
                df, f"{scratch_dir}/{subdir}/step-{uuid4().hex}"
            )

    try:
        yield materialize_temp
    finally:
        Folder(spark, scratch_dir).remove(subdir)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
