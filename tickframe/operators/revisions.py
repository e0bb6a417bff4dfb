"""Bar deliveries: latest usable revision per symbol-day, upserts and audits.

A delivery is usable when its close and volume are non-NULL, not NaN and
positive.  The latest usable delivery of a key has the greatest
``ingested_at``, ties going to the greater ``revision_id``.  Exact repeated
deliveries share a ``revision_id`` and count once.  Every reduction here is a
grouped ``max``/``min`` over a struct whose leading fields are the ordering,
so Spark aggregates partially before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import usable_positive

REVISION_FIELDS = ["open", "high", "low", "close", "volume"]


def usable_revision():
    return usable_positive("close") & usable_positive("volume")


def latest_usable_revisions(revisions: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date) with a usable delivery: the latest one, plus the key's revision count."""
    best = F.max(
        F.when(usable_revision(), F.struct("ingested_at", "revision_id", *REVISION_FIELDS))
    ).alias("best")
    return (
        revisions.groupBy("symbol", "trade_date")
        .agg(best, F.count_distinct("revision_id").alias("n_revisions"))
        .where(F.col("best").isNotNull())
        .select(
            "symbol",
            "trade_date",
            *[F.col(f"best.{c}").alias(c) for c in REVISION_FIELDS[:4]],
            F.col("best.volume").try_cast("bigint").alias("volume"),
            F.col("best.revision_id").alias("revision_id"),
            F.col("best.ingested_at").alias("ingested_at"),
            "n_revisions",
        )
    )


def revision_bars(latest: DataFrame) -> DataFrame:
    """Latest usable deliveries as bars: clean-bar price and volume names, source 'revision'."""
    return latest.select(
        "symbol",
        "trade_date",
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        "volume",
        F.lit("revision").alias("source"),
        "revision_id",
    )


def revision_upsert(clean: DataFrame, revisions: DataFrame) -> DataFrame:
    """Clean bars with the latest usable delivery replacing every bar of its key and new keys inserted."""
    latest = latest_usable_revisions(revisions)
    replaced = revision_bars(latest)
    kept = clean.join(latest.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti").select(
        "symbol",
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        F.lit("clean").alias("source"),
        F.lit(None).cast("bigint").alias("revision_id"),
    )
    return kept.unionByName(replaced)


def bar_corrections(revisions: DataFrame) -> DataFrame:
    """Symbol-days delivered with two or more distinct revisions: first and last close and the move."""
    first = F.min(F.struct("ingested_at", "revision_id", "close")).alias("first")
    last = F.max(F.struct("ingested_at", "revision_id", "close")).alias("last")
    return (
        revisions.groupBy("symbol", "trade_date")
        .agg(F.count_distinct("revision_id").alias("n_revisions"), first, last)
        .where(F.col("n_revisions") >= 2)
        .select(
            "symbol",
            "trade_date",
            "n_revisions",
            F.col("first.ingested_at").alias("first_ingested_at"),
            F.col("last.ingested_at").alias("last_ingested_at"),
            F.col("first.close").alias("first_close"),
            F.col("last.close").alias("last_close"),
            (F.col("last.close") - F.col("first.close")).alias("close_change"),
        )
    )


def delivery_latency(revisions: DataFrame, late_hours=48.0) -> DataFrame:
    """Per trading day: keys delivered, mean and max first-arrival latency in hours, keys later than ``late_hours``."""
    first = revisions.groupBy("symbol", "trade_date").agg(F.min("ingested_at").alias("first_at"))
    # Microseconds from the trade date's 00:00 UTC, independent of the session time zone.
    micros = F.unix_micros("first_at") - F.unix_date("trade_date").cast("bigint") * F.lit(86_400_000_000)
    hours = micros / F.lit(3_600_000_000.0)
    return (
        first.withColumn("latency_hours", hours)
        .groupBy("trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.avg("latency_hours").alias("avg_latency_hours"),
            F.max("latency_hours").alias("max_latency_hours"),
            F.count_if(F.col("latency_hours") > late_hours).alias("n_late"),
        )
    )


def bar_versions(revisions: DataFrame) -> DataFrame:
    """Every version of each delivered bar with the time it was current, ``valid_to`` NULL for the latest.

    Usable deliveries of a symbol-day in order of arrival; of those that arrived at the
    same moment the greatest ``revision_id`` counts.  One that repeats the bar before it
    starts no version.  Neither exact repeats nor the order of the rows change the result.
    """
    key = ["symbol", "trade_date"]
    fields = [*REVISION_FIELDS[:4], F.col("volume").try_cast("bigint").alias("volume")]
    arrived = revisions.where(usable_revision()).select(*key, "ingested_at", F.struct("revision_id", *fields).alias("bar"))
    arrived = arrived.groupBy(*key, "ingested_at").agg(F.max("bar").alias("bar"))
    order = Window.partitionBy(*key).orderBy("ingested_at")
    content = F.struct(*(F.col(f"bar.{name}") for name in REVISION_FIELDS))
    changed = arrived.withColumn("content", content).withColumn("before", F.lag("content").over(order))
    changed = changed.where(~F.col("content").eqNullSafe(F.col("before")))
    return changed.select(
        *key,
        F.row_number().over(order).cast("bigint").alias("version"),
        "content.*",
        "bar.revision_id",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(order).alias("valid_to"),
    )


def bars_as_of(versions: DataFrame, moment) -> DataFrame:
    """The versions of :func:`bar_versions` that were current at ``moment``."""
    return versions.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
