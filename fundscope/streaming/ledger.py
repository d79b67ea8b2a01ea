"""Yearly category totals kept current while expense lines arrive as a stream.

Spark's state store keeps the distinct postings of each line (one, and a few more
where it was corrected), by native streaming operators: copies are dropped, then
postings are gathered per line_id. A line with a new posting comes out with all its
postings, each marked with the batch that brought it. So the batch knows what the line
counted for before and what it counts for now, and passes on the difference. A copy or
a posting older than the current one changes nothing, whatever the batch boundaries. No
watermark is used: a late line is never dropped.

Each micro-batch's changes are summed per (fund_id, year, category) and added
to the totals table in ``foreachBatch``. The table is written as one version
per batch id, computed from the newest earlier version, so a batch replayed
after a failure never counts twice: a complete version is left as it is. The state
store rolls back with the checkpoint in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.expr import clean_name, is_finite
from fundscope.schema import CATEGORIES
from fundscope.session import drop_older, stream_source
from fundscope.sources.versions import complete_versions, new_version

TOTALS_SCHEMA = "fund_id long, year int, category string, total_amount double, n_lines long"


def _prepared(lines: DataFrame) -> DataFrame:
    """The fields the state needs, with the quarantine rule applied per row."""
    cat = clean_name("category")
    clean = (F.col("service_date").isNotNull() & is_finite("amount") & cat.isin(CATEGORIES))
    return lines.select(
        "line_id", F.unix_micros(F.col("posted_at").cast("timestamp")).alias("posted_us"),
        "fund_id", F.year("service_date").alias("year"), cat.alias("category"),
        F.col("amount").cast("double").alias("amount"), F.coalesce(clean, F.lit(False)).alias("clean"))


def line_postings(stream: DataFrame) -> DataFrame:
    """Per line with a new posting: all its distinct postings and the batch's time."""
    # The time is one constant per batch, also when the batch is run again.
    fields = ["posted_us", "fund_id", "year", "category", "amount", "clean"]
    postings = _prepared(stream).dropDuplicates(["line_id", "posted_us"]).select(
        "line_id", F.struct(*fields, F.current_timestamp().alias("batch")).alias("posting"))
    return postings.groupBy("line_id").agg(F.collect_list("posting").alias("postings")).withColumn(
        "batch", F.current_timestamp())


def line_changes(lines: DataFrame) -> DataFrame:
    """What each line adds to a total, and takes from one, since the batch before."""
    known = F.filter("postings", lambda p: p["batch"] != F.col("batch"))
    both = lines.select(F.array_max("postings").alias("new"), F.array_max(known).alias("old"))
    moved = both.filter(~F.col("new.posted_us").eqNullSafe(F.col("old.posted_us")))
    signed = moved.select(F.explode(F.array(
        F.struct(F.col("new").alias("p"), F.lit(1).alias("sign")),
        F.struct(F.col("old").alias("p"), F.lit(-1).alias("sign")))).alias("c")).select("c.*")
    return signed.filter("p.clean").select(
        "p.fund_id", "p.year", "p.category", (F.col("sign") * F.col("p.amount")).alias("d_amount"),
        F.col("sign").alias("d_lines"))


def apply_changes(spark: SparkSession, changes: DataFrame, folder: str, batch_id: int) -> str:
    """Add one batch of changes to the totals table; return the folder of version ``batch_id``."""
    versions = complete_versions(spark, folder)
    if batch_id in versions:
        return versions[batch_id]
    earlier = [path for n, path in versions.items() if n < batch_id]
    delta = changes.groupBy("fund_id", "year", "category").agg(
        F.sum("d_amount").alias("total_amount"), F.sum("d_lines").alias("n_lines"))
    if earlier:
        prev = spark.read.parquet(earlier[-1])
        delta = prev.unionByName(delta).groupBy("fund_id", "year", "category").agg(
            F.sum("total_amount").alias("total_amount"), F.sum("n_lines").alias("n_lines"))
    # A group whose lines have all left it disappears.
    with new_version(spark, folder, batch_id) as version:
        delta.filter(F.col("n_lines") > 0).write.mode("overwrite").parquet(version)
    return version


def start_ledger_totals(spark: SparkSession, source: str, folder: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming job from parquet files under ``source``."""
    schema = spark.read.parquet(source).schema
    folder_in, options = stream_source(spark, source)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines, written = line_postings(reader.parquet(folder_in)), []

    def update(batch: DataFrame, batch_id: int) -> None:
        written.append(apply_changes(batch.sparkSession, line_changes(batch), folder, batch_id))
        drop_older(spark, written)

    writer = lines.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals table after the newest applied batch."""
    versions = complete_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.parquet(list(versions.values())[-1]).select(
        "fund_id", F.col("year").cast("int"), "category", "total_amount",
        F.col("n_lines").cast("bigint"))
