"""The whole daily run: stage the vendor landing, then publish the dashboards.

Steps, each replacing the previous run's output:

1. Stage the requested symbols' vendor rows as raw bars (``raw_stock_data``),
   failing when no requested symbol yielded a row, and record the requested
   symbols that yielded none (``missing_symbols``).
2. Compute the four dashboard datasets from the staged table as written, so
   every dataset derives from the same snapshot.

Every write is a whole-dataset overwrite from deterministic inputs, so a run
that stops part-way and is restarted rewrites every dataset in full and ends
with the same outputs as an uninterrupted run.
"""

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas
from tickframe.plans import dashboard


def end_to_end_refresh(spark: SparkSession, root: str, out: str, single_file=dashboard.SMALL_DATASETS) -> DataFrame:
    """Run staging and publishing; one row per dataset written with its row count."""
    from tickframe.plans.jobs import stage_and_write

    staged, _missing = stage_and_write(spark, root, f"{out}/staging")
    counts = dashboard.export_tables(spark, {"raw_stock_data": staged.select(*schemas.RAW_COLUMNS)}, out, single_file)
    published = dashboard.export_dashboard_tables(spark, staged, out, single_file)
    return counts.unionByName(published)
