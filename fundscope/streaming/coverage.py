"""Coverage returns applied as they arrive: one current row per fund and year.

The merge rule (greatest submitted_at, then return_id, wins) is commutative
and idempotent, so no streaming state is needed: each micro-batch is merged
into the stored table in ``foreachBatch``, and the result after all rows equals
the batch merge of the whole table whatever the arrival order. The table is
written as one version per batch id, computed from the newest earlier version,
so a replayed batch applies every row once: a complete version is left as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.session import drop_older, stream_source
from fundscope.sources.coverage import UPSERT_COLUMNS, merge_returns, quarantined_returns
from fundscope.sources.versions import complete_versions, latest_version, new_version


def merge_batch(spark: SparkSession, batch: DataFrame, folder: str, batch_id: int) -> str:
    """Merge one batch into the stored table; return the folder of version ``batch_id``."""
    versions = complete_versions(spark, folder)
    if batch_id in versions:
        return versions[batch_id]
    prev = next((path for n, path in reversed(versions.items()) if n < batch_id), None)
    current = spark.read.parquet(os.path.join(prev, "table")) if prev else None
    bad = quarantined_returns(batch)
    if prev:
        bad = bad.unionByName(spark.read.parquet(os.path.join(prev, "quarantine")))
    with new_version(spark, folder, batch_id) as out:
        merge_returns(current, batch).write.mode("overwrite").parquet(os.path.join(out, "table"))
        bad.dropDuplicates(["return_id"]).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return out


def start_coverage_upsert(spark: SparkSession, source: str, folder: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    schema = spark.read.parquet(source).schema
    folder_in, options = stream_source(spark, source)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    written = []

    def update(batch: DataFrame, batch_id: int) -> None:
        written.append(merge_batch(spark, batch, folder, batch_id))
        drop_older(spark, written)

    writer = reader.parquet(folder_in).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_table(spark: SparkSession, folder: str, part: str = "table") -> DataFrame:
    df = spark.read.parquet(os.path.join(latest_version(spark, folder), part))
    return df.select(*UPSERT_COLUMNS) if part == "table" else df.select(
        "return_id", "fund_id", "year_label", "submitted_at", F.col("reason"))
