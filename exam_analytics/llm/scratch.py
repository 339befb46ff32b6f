"""Intermediate tables in the shared folder of the cluster.

Writing a table cuts the lineage: a lost executor costs its running tasks and
not the work behind the table. The folders are removed when the process ends, or
earlier by whoever collected them with :func:`collected`.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import storage_root


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as read from the written table."""
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this process that every executor reaches."""
    path = f"{storage_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"
    atexit.register(remove, spark, path)
    for folders in _collecting:
        folders.append(path)
    return path


_collecting: list[list[str]] = []


@contextmanager
def collected() -> Iterator[list[str]]:
    """Lists the folders made inside the ``with`` block, to remove them when they are done with."""
    folders: list[str] = []
    _collecting.append(folders)
    try:
        yield folders
    finally:
        _collecting.remove(folders)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`scratch_folder` made."""
    if spark.sparkContext._jsc is None:
        return
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
