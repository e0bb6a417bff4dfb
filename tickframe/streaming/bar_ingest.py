"""Streaming ingestion of bar deliveries into a current-bars table and daily totals.

The stream reads delivery files with a declared schema.  For each
(symbol, trade_date) a table under the stream's folder holds the latest usable
delivery (greatest ``ingested_at``, ties to the greater ``revision_id``) and the
revision ids seen.  The table is partitioned by trade date.  A micro-batch is
reduced to one row per key, merged with the stored rows of the dates it touches,
and replaces those partitions; the totals of these dates follow.

The table is the only state: nothing is kept in memory, no log grows, and no
delivery is too late.  Merging takes a maximum and a union of sets, so a batch that
is replayed after a failure changes nothing, and the result does not depend on
batch boundaries.

Spark's file source reads a path once.  If a file that was read has since been replaced or
removed, the stream therefore starts afresh in a new folder, over the files as they are now.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators.revisions import REVISION_FIELDS, usable_revision
from tickframe.sources.sinks import finish_replacement, path_exists, replace_partitions

# Layout version of the stream's state and tables; a new layout starts a new folder
# instead of resuming a checkpoint written by an incompatible one.
STATE_VERSION = "v3"

BAR_STATE = """symbol STRING, trade_date DATE, revision_ids ARRAY<BIGINT>,
    best STRUCT<ingested_at: TIMESTAMP, revision_id: BIGINT, open: DOUBLE, high: DOUBLE, low: DOUBLE, close: DOUBLE, volume: DOUBLE>"""
DAILY_TOTALS = "trade_date DATE, stocks_traded BIGINT, total_volume BIGINT, avg_close DOUBLE"


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before the first batch."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _latest_per_key(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("symbol", "trade_date").agg(
        F.max(F.when(usable_revision(), F.struct("ingested_at", "revision_id", *REVISION_FIELDS))).alias("best"),
        F.collect_set("revision_id").alias("revision_ids"),
    )


def _merged(states: DataFrame) -> DataFrame:
    return states.groupBy("symbol", "trade_date").agg(
        F.max("best").alias("best"), F.array_distinct(F.flatten(F.collect_list("revision_ids"))).alias("revision_ids")
    )


def _bars_from_state(state: DataFrame) -> DataFrame:
    return state.where(F.col("best").isNotNull()).select(
        "symbol",
        "trade_date",
        F.col("best.open").alias("open"),
        F.col("best.high").alias("high"),
        F.col("best.low").alias("low"),
        F.col("best.close").alias("close"),
        F.col("best.volume").try_cast("bigint").alias("volume"),
        F.col("best.revision_id").alias("revision_id"),
        F.col("best.ingested_at").alias("ingested_at"),
        F.size("revision_ids").cast("bigint").alias("n_revisions"),
    )


def _daily_totals(bars: DataFrame) -> DataFrame:
    return bars.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("stocks_traded"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.avg("close").alias("avg_close"),
    )


def _batch_writer(folder: str, with_totals: bool, on_bars: Callable[[DataFrame, str], None] | None):
    bars_path, totals_path = f"{folder}/bars", f"{folder}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The calendar bounds the number of dates.
        dates = [r["trade_date"] for r in batch.select("trade_date").distinct().collect()]
        if not dates:
            return
        day = F.col("trade_date")
        touched = F.when(day.isNull(), None in dates).otherwise(day.isin([d for d in dates if d is not None]))
        before = stored_table(spark, bars_path, BAR_STATE).where(touched)
        replace_partitions(_merged(before.unionByName(_latest_per_key(batch))), bars_path, "trade_date")
        if with_totals:
            fresh = _daily_totals(_bars_from_state(stored_table(spark, bars_path, BAR_STATE).where(touched)))
            others = stored_table(spark, totals_path, DAILY_TOTALS).where(~touched)
            replace_partitions(others.unionByName(fresh), totals_path)
        if on_bars:
            on_bars(batch, folder)

    return write


def start_bar_ingest(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str = "*.parquet",
    folder: str = "",
    max_files_per_trigger: int | None = None,
    with_totals: bool = True,
    available_now: bool = True,
    on_bars: Callable[[DataFrame, str], None] | None = None,
):
    """Start the ingestion stream over ``source_dir`` (files matching ``file_pattern``, in any sub-folder).

    Checkpoint and tables live under ``folder``.  Returns the
    ``StreamingQuery``; with ``available_now`` it processes what has landed
    and stops.  ``on_bars`` is called with each micro-batch and ``folder`` once its
    bars are in place; it must bear being repeated.
    """
    finish_replacement(spark, f"{folder}/bars", "trade_date")
    finish_replacement(spark, f"{folder}/totals")
    reader = (
        spark.readStream.schema(schemas.BAR_REVISIONS)
        .option("pathGlobFilter", file_pattern)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (
        stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(_batch_writer(folder, with_totals, on_bars))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The current bar of every symbol-day with a usable delivery."""
    return _bars_from_state(stored_table(spark, f"{folder}/bars", BAR_STATE))


def current_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The current totals of every trade date with at least one current bar."""
    return stored_table(spark, f"{folder}/totals", DAILY_TOTALS)


def _stream_path(spark: SparkSession, source: str) -> str:
    """The path that the stream watches for a table that is one file or a folder of part files.

    A stream reads folders or patterns, so a single file is named by a pattern that only it matches.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return source
    head, _, name = source.rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


FILES = "file_path STRING, file_size BIGINT, file_modification_time TIMESTAMP, attempt INT"


def _state_folder(spark: SparkSession, source: str, folder: str) -> str:
    """The stream's folder for the files at ``source``: the last one, unless a file that it may have read has changed.

    The files are noted before the stream reads them, so a change is noticed even if the run stops in between.
    """
    table = spark.read.schema(schemas.BAR_REVISIONS).option("recursiveFileLookup", True).parquet(source)
    now = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    noted = stored_table(spark, f"{folder}/files", FILES)
    last = noted.agg(F.max("attempt")).first()[0] or 0
    known = noted.where(F.col("attempt") == last).drop("attempt")
    attempt = last if known.subtract(now).isEmpty() else last + 1
    seen = known.schema.names
    fresh = now if attempt > last else now.subtract(known)
    fresh.select(*seen, F.lit(attempt).alias("attempt")).coalesce(1).write.mode("append").parquet(f"{folder}/files")
    return f"{folder}/{attempt}"


def process_landed(
    spark: SparkSession, source: str, folder: str, with_totals: bool = False, on_bars: Callable[[DataFrame, str], None] | None = None
) -> str:
    """Process every delivery that has landed at ``source``; returns the folder that holds the stream's tables."""
    state = _state_folder(spark, source, folder)
    start_bar_ingest(spark, _stream_path(spark, source), folder=state, with_totals=with_totals, on_bars=on_bars).awaitTermination()
    return state


def run_bar_ingest(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Process every delivery that has landed at ``source`` and return the current bars."""
    return current_bars(spark, process_landed(spark, source, folder, with_totals=False))


def run_daily_totals(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Process every delivery that has landed at ``source`` and return the current daily totals."""
    return current_daily_totals(spark, process_landed(spark, source, folder, with_totals=True))
