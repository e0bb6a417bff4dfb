"""Staging of vendor series into raw bars, and checks on staged bars.

The vendor landing holds one block of daily rows per fetched symbol.  Staging
keeps the requested symbols, parses dates strictly, attaches company metadata
(an unlisted symbol gets its own ticker as name and 'Unknown' sector and
industry) and lays the rows out in the ten-column raw-bar order.  Symbols are
matched as exact text: no trimming, no case folding.

Dimension tables (universe, metadata) carry no broadcast hint: Spark picks the join
by their size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import parse_iso_date

# Vendor field names and the raw-bar names they map to.
VENDOR_FIELD_NAMES = {
    "date": "Date",
    "1. open": "Open",
    "2. high": "High",
    "3. low": "Low",
    "4. close": "Close",
    "5. volume": "Volume",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "symbol": "Symbol",
}

class MissingColumnsError(ValueError):
    """A source lacks required columns."""


class NoDataError(RuntimeError):
    """No requested symbol yielded any row."""


def normalize_vendor_columns(df: DataFrame) -> DataFrame:
    """Rename vendor field names (``4. close`` or ``close`` ...) to raw-bar names (``Close``).

    Names containing dots are renamed before any expression touches them.
    """
    mapping = {c: VENDOR_FIELD_NAMES[c] for c in df.columns if c in VENDOR_FIELD_NAMES}
    return df.withColumnsRenamed(mapping)


def require_columns(df: DataFrame, names=("Date", "Open", "High", "Low", "Close", "Volume"), keep_extra=()) -> DataFrame:
    """Fail naming every missing required column; otherwise keep only required plus ``keep_extra``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df.select(*names, *[c for c in keep_extra if c in df.columns])


def requested_symbols(universe: DataFrame) -> DataFrame:
    """Distinct requested symbol texts with their first request position and request count."""
    return universe.groupBy("symbol").agg(
        F.min("requested_order").alias("first_requested_order"),
        F.count(F.lit(1)).alias("times_requested"),
    )


def select_universe(bars: DataFrame, universe: DataFrame, key="symbol", universe_key="symbol") -> DataFrame:
    """Keep bars whose symbol is requested (exact text), as a semi join."""
    u = universe.select(F.col(universe_key).alias(key)).distinct()
    return bars.join(u, key, "left_semi")


def enrich_metadata(bars: DataFrame, metadata: DataFrame, key="Symbol") -> DataFrame:
    """Attach Company_Name, Sector and Industry; unlisted symbols get their ticker and 'Unknown'."""
    meta = metadata.select(
        F.col("symbol").alias(key),
        F.col("name").alias("_name"),
        F.col("sector").alias("_sector"),
        F.col("industry").alias("_industry"),
        F.lit(True).alias("_listed"),
    )
    joined = bars.join(meta, key, "left")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    return joined.withColumns(
        {
            "Company_Name": F.when(listed, F.col("_name")).otherwise(F.col(key)),
            "Sector": F.when(listed, F.col("_sector")).otherwise(F.lit("Unknown")),
            "Industry": F.when(listed, F.col("_industry")).otherwise(F.lit("Unknown")),
        }
    ).drop("_name", "_sector", "_industry", "_listed")


def vendor_to_raw(vendor: DataFrame, metadata: DataFrame) -> DataFrame:
    """Vendor rows with a valid date as ten-column raw bars (no symbol filter, no price checks)."""
    rows = normalize_vendor_columns(vendor)
    rows = require_columns(rows, keep_extra=("Symbol",))
    rows = rows.withColumn("Date", parse_iso_date("Date")).where(F.col("Date").isNotNull())
    return enrich_metadata(rows, metadata).select(*schemas.RAW_COLUMNS)


def stage_vendor_series(vendor: DataFrame, universe: DataFrame, metadata: DataFrame) -> DataFrame:
    """Raw bars for the requested symbols from the vendor landing, enriched with metadata."""
    requested = normalize_vendor_columns(vendor)
    requested = select_universe(requested, universe, key="Symbol")
    return vendor_to_raw(requested, metadata)


def missing_symbols(universe: DataFrame, vendor: DataFrame) -> DataFrame:
    """Requested symbols with no vendor row at all (valid or not), exact text match."""
    landed = vendor.select("symbol").distinct()
    return requested_symbols(universe).join(landed, "symbol", "left_anti")


def ensure_some_data(staged: DataFrame) -> DataFrame:
    """Raise :class:`NoDataError` when staging produced no row; return the frame unchanged otherwise."""
    if staged.isEmpty():
        raise NoDataError("no requested symbol yielded any row")
    return staged


def duplicate_bar_keys(raw: DataFrame) -> DataFrame:
    """Symbol-days (valid dates) occurring more than once, and whether their copies agree.

    Copies are compared on all ten columns with NULL equal to NULL and NaN
    equal to NaN, by counting distinct rows per key.  NaN counts as the greatest close.
    """
    rows = raw.withColumn("_d", parse_iso_date("Date")).where(F.col("_d").isNotNull())
    versions = rows.groupBy("Symbol", "_d", *[c for c in schemas.RAW_COLUMNS if c != "Symbol"]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        versions.groupBy("Symbol", "_d")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("Close").alias("min_close"),
            F.max("Close").alias("max_close"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            F.col("Symbol").alias("symbol"),
            F.col("_d").alias("trade_date"),
            "n_rows",
            "n_versions",
            (F.col("n_versions") == 1).alias("all_identical"),
            "min_close",
            "max_close",
        )
    )


def merge_vendor_fetch(raw: DataFrame, vendor: DataFrame, metadata: DataFrame) -> DataFrame:
    """Upsert a vendor landing into raw bars on (Symbol, Date).

    Only valid-date rows take part.  Vendor rows (all symbols, metadata
    attached, exact repeats collapsed) replace every raw row of their key;
    other raw rows pass through unchanged.  Merging the same landing twice
    gives the same table.
    """
    fresh = vendor_to_raw(vendor, metadata).distinct()
    staged = raw.withColumn("Date", parse_iso_date("Date")).where(F.col("Date").isNotNull())
    keys = fresh.select("Symbol", "Date").distinct()
    kept = staged.join(keys, ["Symbol", "Date"], "left_anti")
    return kept.select(*schemas.RAW_COLUMNS).unionByName(fresh)


def _side_values(df: DataFrame, prefix: str) -> DataFrame:
    """Per key: the agreed close/open/volume when all rows agree, plus whether the rows conflict.

    Agreement treats NULL as equal to NULL and NaN as equal to NaN, by
    counting distinct (close, open, volume) versions of the key.
    """
    versions = df.groupBy("symbol", "trade_date", "close", "open", "volume").agg(F.lit(1).alias("_x"))
    return versions.groupBy("symbol", "trade_date").agg(
        (F.count(F.lit(1)) > 1).alias(f"{prefix}_conflict"),
        F.first("close").alias(f"{prefix}_close"),
        F.first("open").alias(f"{prefix}_open"),
        F.first("volume").alias(f"{prefix}_volume"),
    )


def _differs(a, b):
    """NULL-safe, NaN-aware inequality: NULL differs from a value, NaN from everything."""
    return ~a.eqNullSafe(b) | F.isnan(a) | F.isnan(b)


def vendor_reconciliation(raw: DataFrame, vendor: DataFrame) -> DataFrame:
    """Symbol-days present on both sides whose close, open or volume disagree, or whose side conflicts."""
    raw_side = raw.select(
        F.col("Symbol").alias("symbol"),
        parse_iso_date("Date").alias("trade_date"),
        F.col("Close").alias("close"),
        F.col("Open").alias("open"),
        F.col("Volume").alias("volume"),
    ).where(F.col("trade_date").isNotNull())
    vendor_side = vendor.select(
        "symbol",
        parse_iso_date("date").alias("trade_date"),
        "close",
        "open",
        "volume",
    ).where(F.col("trade_date").isNotNull())
    joined = _side_values(raw_side, "raw").join(_side_values(vendor_side, "vendor"), ["symbol", "trade_date"])
    mismatch = (
        _differs(F.col("raw_close"), F.col("vendor_close"))
        | _differs(F.col("raw_open"), F.col("vendor_open"))
        | _differs(F.col("raw_volume"), F.col("vendor_volume"))
    )
    status = (
        F.when(F.col("raw_conflict"), F.lit("conflict_raw"))
        .when(F.col("vendor_conflict"), F.lit("conflict_vendor"))
        .when(mismatch, F.lit("mismatch"))
    )

    def agreed(side, field):
        return F.when(~F.col(f"{side}_conflict"), F.col(f"{side}_{field}")).alias(f"{side}_{field}")

    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "symbol",
            "trade_date",
            agreed("raw", "close"),
            agreed("vendor", "close"),
            agreed("raw", "volume"),
            agreed("vendor", "volume"),
            "status",
        )
    )
