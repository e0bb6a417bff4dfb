"""Incremental refresh of a stored technical table after bar revisions.

The technical table is stored by year of the trade date, next to the deliveries already
applied to it and each symbol's metadata.  A run applies only deliveries that are new.

A changed or inserted bar reaches its own row and at most 49 later ones of its symbol
(``ma_50``; RSI needs 15 closes, volatility 20 returns).  These rows are recomputed, with
the 50 rows before them as warm-up, and only the years that hold them are rewritten.
The result equals a full recompute over the merged bars.

If an applied delivery is withdrawn or replaced, what it had overwritten is no longer
stored, so the table is rebuilt from the raw bars.  A run that stops anywhere is
repaired by the next one: deliveries count as applied only once their rows are in place.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import BAR_ORDER, TIE_BREAK
from tickframe.operators.clean import clean_bars, with_bar_measures
from tickframe.operators.indicators import technical_indicators
from tickframe.operators.revisions import latest_usable_revisions, revision_bars
from tickframe.sources import sinks, tables

# Rows of history the indicators look back over, current row excluded.
LOOKBACK_ROWS = 50


def with_year(technical: DataFrame) -> DataFrame:
    """Add the store's partition column."""
    return technical.withColumn("year", F.year("trade_date"))


def write_technical_store(technical: DataFrame, path: str) -> None:
    """Store the technical table by year, replacing all earlier content.

    Each task writes its symbols' years as they come, so the wide rows are not shuffled once more.
    """
    with_year(technical).write.mode("overwrite").partitionBy("year").parquet(path)


def read_technical_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.TECHNICAL_COLUMNS)


def symbol_metadata(clean: DataFrame) -> DataFrame:
    """Each symbol's company name, sector and industry: the least value where its bars disagree.

    Repeats go first: they fold in a hash table, while the least of a text needs all its rows sorted.
    Dealing the rest out anew keeps Spark from merging the two steps.
    """
    texts = ["company_name", "sector", "industry"]
    return clean.select("symbol", *texts).distinct().repartition("symbol").groupBy("symbol").agg(*(F.min(name).alias(name) for name in texts))


def merged_clean_bars(clean: DataFrame, revisions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Clean bars after the revision upsert (13 columns).

    Bars that no revision replaces pass through unchanged.  Revision rows get
    their symbol's row of ``metadata`` and the per-bar measures.
    """
    latest = latest_usable_revisions(revisions)
    kept = clean.join(latest.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti")
    revised = revision_bars(latest).drop("source", "revision_id")
    revised = with_bar_measures(revised.join(metadata, "symbol", "left"))
    return kept.select(*schemas.CLEAN_COLUMNS).unionByName(revised.select(*schemas.CLEAN_COLUMNS))


def affected_spans(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Per symbol with changed bars: ``first_change`` and ``last_reached``, the last date whose indicators can change.

    ``changes`` has ``symbol`` and ``trade_date``.
    """
    spans = changes.groupBy("symbol").agg(F.min("trade_date").alias("first_change"), F.max("trade_date").alias("last_change"))
    later = stored.select("symbol", "trade_date").join(spans, "symbol").where(F.col("trade_date") > F.col("last_change"))
    place = F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date"))
    reached = later.withColumn("_r", place).where(F.col("_r") < LOOKBACK_ROWS).groupBy("symbol").agg(F.max("trade_date").alias("reached"))
    return spans.join(reached, "symbol", "left").select("symbol", "first_change", F.coalesce("reached", "last_change").alias("last_reached"))


def recomputed_rows(stored: DataFrame, revisions: DataFrame, spans: DataFrame, metadata: DataFrame) -> DataFrame:
    """Technical rows of the affected spans, after merging the revisions."""
    bars = stored.select(*schemas.CLEAN_COLUMNS).join(spans, "symbol").where(F.col("trade_date") <= F.col("last_reached"))
    # Latest warm-up rows first: descending bar order (NULLs last mirrors ascending NULLs first).
    desc = [F.col(c).desc_nulls_last() for c in (*BAR_ORDER, *TIE_BREAK)]
    before = bars.where(F.col("trade_date") < F.col("first_change"))
    warm = before.withColumn("_r", F.row_number().over(Window.partitionBy("symbol").orderBy(*desc))).where(
        F.col("_r") <= LOOKBACK_ROWS
    )
    span = bars.where(F.col("trade_date") >= F.col("first_change"))
    window_bars = warm.select(*schemas.CLEAN_COLUMNS).unionByName(span.select(*schemas.CLEAN_COLUMNS))
    return (
        technical_indicators(merged_clean_bars(window_bars, revisions, metadata))
        .join(spans, "symbol")
        .where(F.col("trade_date") >= F.col("first_change"))
        .select(*schemas.TECHNICAL_COLUMNS)
    )


def apply_revisions(spark: SparkSession, store: str, revisions: DataFrame, metadata: DataFrame) -> None:
    """Update the stored technical table in place.

    ``revisions`` holds all deliveries of every symbol-day that changes, and ``metadata``
    each symbol's company name, sector and industry.
    """
    stored = spark.read.parquet(store)
    # Two dates per changed symbol go to every task, so that the stored history stays where it is.
    spans = F.broadcast(sinks.store_table(affected_spans(stored, latest_usable_revisions(revisions)), f"{store}-spans"))
    fresh = with_year(recomputed_rows(stored, revisions, spans, metadata))
    # Few values: the calendar bounds them.
    years = [r.year for r in spans.select(F.explode(F.sequence(F.year("first_change"), F.year("last_reached"))).alias("year")).distinct().collect()]
    if not years:
        return
    inside = F.coalesce(F.col("trade_date").between(F.col("first_change"), F.col("last_reached")), F.lit(False))
    kept = stored.where(F.col("year").isin(years)).join(spans, "symbol", "left").where(~inside).drop("first_change", "last_reached")
    sinks.replace_partitions(kept.unionByName(fresh), store, "year")


def files_version(table: DataFrame) -> str:
    """A text that changes when the files of a table do."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0] or "empty"


def incremental_indicator_refresh(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Bring the stored technical table up to date with the deliveries and return it.

    The table is computed in full only when none is stored yet for the staged bars as
    they are now, or when a delivery that it holds is gone.
    """
    raw = tables.read_raw_bars(spark, root)
    version = files_version(raw)
    store, applied_path, metadata_path = (f"{folder}/{name}-{version}" for name in ("stock_technical_data", "applied", "metadata"))
    revisions = tables.read_bar_revisions(spark, root).distinct()
    applied = None
    if all(sinks.path_exists(spark, f"{path}/_SUCCESS") for path in (store, applied_path, metadata_path)):
        sinks.finish_replacement(spark, store, "year")
        applied = spark.read.schema(schemas.BAR_REVISIONS).parquet(applied_path)
    rebuild = applied is None or not applied.subtract(revisions).isEmpty()
    if rebuild:
        clean = clean_bars(raw)
        symbol_metadata(clean).write.mode("overwrite").parquet(metadata_path)
        write_technical_store(technical_indicators(clean), store)
        new = revisions
    else:
        new = revisions.subtract(applied)
    if not new.isEmpty():
        changed = revisions.join(new.select("symbol", "trade_date").distinct(), ["symbol", "trade_date"], "left_semi")
        apply_revisions(spark, store, changed, spark.read.parquet(metadata_path))
    if rebuild or not new.isEmpty():
        revisions.write.mode("overwrite").parquet(applied_path)
    return read_technical_store(spark, store)
