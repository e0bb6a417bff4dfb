"""Writers for exported datasets and stores.

CSV exports are headed, quote every text field that needs it, keep NULL
distinct from the empty string and write doubles at full precision, so a
read-back with the declared schema returns the same values.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options used for both writing and reading, so a round trip is lossless:
# with Spark's defaults an empty string is written as "" and NULL as nothing;
# quotes are escaped by doubling them; leading and trailing spaces are kept;
# embedded newlines are allowed inside quoted fields.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": None,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


# Token for NULL when NULL and the empty string must stay distinct.  Spark's
# CSV reader reads both an empty field and a quoted empty field as NULL when
# NULL is written as nothing, so a lossless round trip writes NULL as this
# token instead (a text value equal to the token itself would read as NULL).
DISTINCT_NULL = "\\N"


# A quoted field may hold line breaks, so one task has to read a CSV file whole.
ROWS_PER_FILE = 500_000


def _csv_options(mode: str, null_value=None):
    opts = {k: v for k, v in CSV_OPTIONS.items() if v is not None}
    if null_value is not None:
        opts["nullValue"] = null_value
    if mode == "write":
        opts.pop("multiLine", None)
        opts["quoteAll"] = "false"
    return opts


def write_csv_table(
    df: DataFrame,
    path: str,
    sort_by=None,
    single_file: bool = False,
    null_value=None,
) -> int:
    """Write ``df`` as headed CSV under ``path``, replacing earlier output; returns the number of rows written.

    ``sort_by`` orders the rows.  With ``single_file`` the rows are range
    partitioned into one task and written as one part file; otherwise the
    output is range partitioned on the sort key so every part file is sorted
    and the parts are in key order; no part has more than :data:`ROWS_PER_FILE`
    rows.  ``null_value`` (e.g. :data:`DISTINCT_NULL`) writes NULL as
    a token so empty strings and NULL read back distinct.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    most = 0 if single_file else ROWS_PER_FILE
    written = Observation()
    out = out.observe(written, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(**_csv_options("write", null_value)).option("maxRecordsPerFile", most).csv(path)
    return written.get["rows"]


def read_csv_table(spark: SparkSession, path: str, schema, null_value=None) -> DataFrame:
    """Read headed CSV written by :func:`write_csv_table` with a declared schema (no inference)."""
    return (
        spark.read.schema(schema)
        .options(**_csv_options("read", null_value))
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


@contextmanager
def case_sensitive_names(spark: SparkSession) -> Iterator[None]:
    """Let a table be written whose column names differ only in case."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def store_table(table: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path``; returns it as read back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def replace_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    """Replace those partitions of the table at ``path`` that ``rows`` has rows for.

    The rows are first written whole beside the table, so they may derive from
    the partitions that they replace.  If the run stops while partitions are
    swapped, :func:`finish_replacement` completes the swap from that copy.
    """
    rows.write.mode("overwrite").parquet(f"{path}-pending")
    finish_replacement(rows.sparkSession, path, *keys)


def finish_replacement(spark: SparkSession, path: str, *keys: str) -> None:
    """Put the latest replacement in place; does nothing if none was written whole.  Repeating it is harmless."""
    if not path_exists(spark, f"{path}-pending/_SUCCESS"):
        return
    (
        spark.read.parquet(f"{path}-pending")
        .hint("rebalance", *map(F.col, keys))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def update_partitions(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Bring the table at ``path`` up to date with ``rows``; returns it as read back.

    Only partitions whose rows differ are written.  The whole table is replaced if it
    is new or holds a partition that ``rows`` has no rows for.  The values of ``key`` must be few.
    """
    spark = rows.sparkSession
    finish_replacement(spark, path, key)
    digest = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")))
    fresh = {r[0]: r[1] for r in rows.groupBy(key).agg(digest).collect()}
    stored = spark.read.schema(rows.schema).parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else None
    before = {r[0]: r[1] for r in stored.select(*rows.columns).groupBy(key).agg(digest).collect()} if stored else {}
    changed = [value for value, content in fresh.items() if before.get(value) != content]
    if stored is None or before.keys() - fresh.keys():
        rows.hint("rebalance", F.col(key)).write.mode("overwrite").partitionBy(key).parquet(path)
    elif changed:
        replace_partitions(rows.where(F.col(key).isin(changed)), path, key)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def read_csv_by_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """:func:`read_csv_table` for names that differ only in case: columns are taken in the order of ``schema``."""
    places = T.StructType([T.StructField(f"column_{i}", field.dataType) for i, field in enumerate(schema)])
    # The reader takes 20,480 columns unless told otherwise.
    reader = spark.read.schema(places).options(**_csv_options("read")).option("maxColumns", len(places) + 1)
    return reader.csv(path).toDF(*schema.names)


def write_partitioned_store(df: DataFrame, path: str, key: str = "symbol", fmt: str = "parquet") -> None:
    """Persist ``df`` partitioned by ``key`` (one folder per value), replacing earlier content.

    Rows are shuffled on the key first so each folder gets one file per task
    instead of one per input partition.
    """
    (
        df.repartition(key)
        .write.mode("overwrite")
        .partitionBy(key)
        .format(fmt)
        .save(path)
    )


def read_partitioned_store(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a store written by :func:`write_partitioned_store`.

    The declared schema types the partition column, so digit-only keys keep
    their leading zeros.  Filters on the key prune folders.
    """
    return spark.read.schema(schema).format(fmt).load(path)
