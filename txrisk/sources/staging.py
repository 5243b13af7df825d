"""Intermediate tables of one run, written as Parquet to the shared folder.

A staged table cuts the lineage: tasks that are rerun after an executor is
lost read the stored rows again instead of recomputing them. Spark also knows
its size exactly, so joins with a small staged table are broadcast by Spark's
own size check, and reads take only the columns they need.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txrisk.session import new_run_dir

_within: ContextVar[list[Staging] | None] = ContextVar("staged tables of the current block", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete every table that is staged within the block once it ends well.

    For jobs that store their result: what is read after the block must have
    been written by then, to a place made outside of it. After an error the
    tables stay, for a look at them.
    """
    staged: list[Staging] = []
    token = _within.set(staged)
    try:
        yield
    finally:
        _within.reset(token)
    for staging in staged:
        staging.clear()


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored rows."""
    return Staging(df.sparkSession, "stage").table(df)


class Staging:
    """The staged tables of one run, each in a folder of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._dir = new_run_dir(spark, name)
        self._count = 0
        self._paths: dict[int, str] = {}
        if (staged := _within.get()) is not None:
            staged.append(self)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored rows."""
        path = f"{self._dir}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this object wrote, once nothing reads it."""
        self._delete(self._paths.pop(id(stored)))

    def clear(self) -> None:
        """Delete all tables that this object wrote, and their folder."""
        self._paths.clear()
        self._delete(self._dir)

    def _delete(self, folder: str) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
