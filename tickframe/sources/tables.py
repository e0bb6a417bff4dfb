"""Scans of the input tables, always with a declared schema.

Tables live in one folder as ``<root>/<name>.parquet``.  Declaring the schema
skips inference, keeps ticker text such as ``004127`` as a string and lets the
Parquet reader prune columns and push filters into the scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the given schema."""
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_raw_bars(
    spark: SparkSession, root: str, fmt: str = "parquet", path: str | None = None, null_value=None
) -> DataFrame:
    """Staged raw bars (text Date) from Parquet, or from headed CSV with ``fmt='csv'``."""
    if fmt == "csv":
        from tickframe.sources.sinks import read_csv_table

        return read_csv_table(spark, path or root, schemas.RAW_BARS, null_value=null_value)
    return spark.read.schema(schemas.RAW_BARS).parquet(path or table_path(root, "raw_bars"))


def vendor_columns(names: list[str]) -> dict[str, list[str]]:
    """For each vendor series field, the columns among ``names`` that hold it, by the vendor's own name or the plain one.

    Fails with the names of required fields that have none.
    """
    from tickframe.operators.ingest import VENDOR_FIELD_NAMES, MissingColumnsError

    found = {field.name: [name for name in names if VENDOR_FIELD_NAMES.get(name, name).lower() == field.name] for field in schemas.VENDOR_SERIES}
    missing = [field.capitalize() for field, columns in found.items() if not columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return found


def vendor_fields(landed: DataFrame) -> DataFrame:
    """The vendor series columns by name, whatever their order; files of one table may name a field differently."""
    found = vendor_columns(landed.columns)
    return landed.select(
        *(
            F.coalesce(*(F.col(f"`{name}`").cast(field.dataType) for name in found[field.name])).alias(field.name)
            for field in schemas.VENDOR_SERIES
        )
    )


def read_vendor_series(spark: SparkSession, root: str) -> DataFrame:
    return vendor_fields(spark.read.option("mergeSchema", True).parquet(table_path(root, "vendor_series")))


def read_complete_vendor_series(spark: SparkSession, root: str) -> DataFrame:
    """:func:`read_vendor_series`, failing with the names of required fields that any part file lacks.

    Spark reads a column that a part file lacks as NULL.  So the files in which a field is NULL
    throughout are found in one pass, and only these few are looked at one by one.
    """
    landed = spark.read.option("mergeSchema", True).parquet(table_path(root, "vendor_series"))
    found = vendor_columns(landed.columns)
    filled = [F.count(F.coalesce(*(F.col(f"`{name}`").cast("string") for name in names))) for names in found.values()]
    files = landed.groupBy("_metadata.file_path").agg(F.least(*filled).alias("filled")).where("filled = 0")
    for row in files.select("file_path").toLocalIterator():
        vendor_columns(spark.read.parquet(row.file_path).columns)
    return vendor_fields(landed)


def read_vendor_landing(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Vendor files landed one folder per fetched symbol (``<path>/symbol=XYZ/...``).

    All folders are read in one parallel scan.  CSV columns are matched by the
    header, and a file whose header differs from the first one fails the read.
    ``symbol`` comes from the folder name and is declared as text, so
    ``symbol=0700`` stays ``'0700'``.
    """
    reader = spark.read.option("basePath", path)
    if fmt != "csv":
        return vendor_fields(reader.schema(schemas.VENDOR_SERIES).format(fmt).load(path))
    names = [name for name in reader.option("header", True).csv(path).columns if name != "symbol"]
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*names, "symbol"]])
    return vendor_fields(spark.read.option("basePath", path).schema(text).option("header", True).option("enforceSchema", False).csv(path))


def read_company_metadata(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "company_metadata", schemas.COMPANY_METADATA)


def read_symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "symbol_universe", schemas.SYMBOL_UNIVERSE)


def read_bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_revisions", schemas.BAR_REVISIONS)
