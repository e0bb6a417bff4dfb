"""Intermediate tables in the folder that all executors share."""

import uuid

from pyspark.sql import DataFrame, functions as F

from tickframe.session import shared_folder


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new shared folder and return a DataFrame that reads it.

    This cuts the lineage: later jobs reread the files, so losing an executor
    costs nothing that was computed before.  Each call takes a new folder; the
    files live as long as the checkpoint folder does.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/tickframe/llm/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_row_keys(frame: DataFrame) -> DataFrame:
    """The rows as ``own``, next to a ``row_key`` that no two rows share.

    A column of the same name in ``frame`` stays untouched inside ``own``.  The rows are
    stored, so every later read finds the same keys.
    """
    return materialize(frame.select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("row_key")), "rows")
