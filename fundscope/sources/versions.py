"""Tables published in versions, so that a reader never meets half a table.

Each publication goes to a new folder (``v0000000001``, ...) and is marked complete at its
end. Readers take the newest complete version; what a failed run leaves behind is passed over.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundscope.session import list_dir

_COMPLETE = "_COMPLETE"


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name[1:]) for name in list_dir(spark, folder) if name[:1] == "v" and name[1:].isdigit())


def complete_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Number and path of each complete version, oldest first."""
    paths = {n: os.path.join(folder, f"v{n:010d}") for n in _numbers(spark, folder)}
    return {n: path for n, path in paths.items() if _COMPLETE in list_dir(spark, path)}


def latest_version(spark: SparkSession, folder: str) -> str:
    """Path of the newest complete version."""
    versions = complete_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no complete version under {folder}")
    return list(versions.values())[-1]


@contextmanager
def new_version(spark: SparkSession, folder: str, number: int | None = None) -> Iterator[str]:
    """The path to write a version to; it is complete once the block ends without an error.

    Without ``number`` it follows all others, complete or not. One writer works at a time.
    """
    if number is None:
        number = max(_numbers(spark, folder), default=0) + 1
    path = os.path.join(folder, f"v{number:010d}")
    yield path
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, _COMPLETE))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def publish(tables: Mapping[str, DataFrame], folder: str) -> str:
    """Write tables as the next version; return its path, under which each has its name."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, folder) as path:
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(os.path.join(path, name))
    return path
