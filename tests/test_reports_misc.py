"""Approximate summaries within their bounds, idempotent merges, close matrix order, top movers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.builders import clean_frame
from tests.conftest import data_dir
from tickframe.operators import distribution, ingest, reports, revisions
from tickframe.operators.clean import clean_bars
from tickframe.sources import tables


def test_quantiles_are_data_values_within_rank_bound(spark):
    clean = clean_bars(tables.read_raw_bars(spark, data_dir("sf0.01")))
    q = {r["trade_date"]: r for r in distribution.daily_return_quantiles(clean).collect()}
    values = (
        clean.where(F.col("daily_return").isNotNull())
        .groupBy("trade_date")
        .agg(F.sort_array(F.collect_list("daily_return")).alias("v"))
        .collect()
    )
    for row in values:
        v, got = row["v"], q[row["trade_date"]]
        n = len(v)
        assert got["n_returns"] == n
        assert got["p05"] <= got["p50"] <= got["p95"]
        for name, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            positions = [i + 1 for i, x in enumerate(v) if x == got[name]]
            target = math.ceil(p * n)
            assert positions and min(abs(pos - target) for pos in positions) <= math.ceil(0.01 * n)


def test_approx_distinct_symbols_within_bound(spark):
    clean = clean_bars(tables.read_raw_bars(spark, data_dir("sf0.1")))
    got = distribution.approx_symbols_per_sector_year(clean)
    exact = clean.groupBy("sector", F.year("trade_date").cast("int").alias("year")).agg(
        F.count_distinct("symbol").alias("exact")
    )
    for r in got.join(exact, ["sector", "year"]).collect():
        e, a = r["exact"], r["approx_symbols"]
        assert abs(a - e) <= (1 if e < 20 else 0.05 * e)


def test_merges_are_idempotent(spark):
    root = data_dir("sf0.01")
    raw = tables.read_raw_bars(spark, root)
    vendor = tables.read_vendor_series(spark, root)
    meta = tables.read_company_metadata(spark, root)
    once = ingest.merge_vendor_fetch(raw, vendor, meta)
    twice = ingest.merge_vendor_fetch(once.withColumn("Date", F.date_format("Date", "yyyy-MM-dd")), vendor, meta)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    clean = clean_bars(raw)
    revs = tables.read_bar_revisions(spark, root)
    up1 = revisions.revision_upsert(clean, revs)
    as_clean = up1.drop("source", "revision_id").join(
        clean.select("symbol", "company_name", "sector", "industry").distinct(), "symbol", "left"
    )
    up2 = revisions.revision_upsert(as_clean, revs).drop("source", "revision_id")
    base = up1.drop("source", "revision_id")
    assert base.exceptAll(up2).count() == 0 and up2.exceptAll(base).count() == 0


def test_top_movers_ranks(spark):
    clean = clean_bars(tables.read_raw_bars(spark, data_dir("sf0.01")))
    movers = reports.daily_top_movers(clean)
    counts = movers.groupBy("trade_date", "direction").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert counts.where((F.col("m") != F.col("n")) | (F.col("n") > 5)).count() == 0
    # Each ranking drops all but the first rows of a day before the shuffle.
    plan = movers._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 4


def test_top_movers_by_hand(spark):
    day = dt.date(2026, 3, 2)
    # BBB and CCC tie, so the smaller symbol comes first in both rankings.
    rows = [("CCC", day, 10.0, 11.0, 10.0, 11.0, 5), ("BBB", day, 10.0, 11.0, 10.0, 11.0, 5), ("AAA", day, 10.0, 10.0, 9.0, 9.0, 5)]
    got = sorted((r.direction, r.rank, r.symbol) for r in reports.daily_top_movers(clean_frame(spark, rows), k=2).collect())
    assert got == [("gainer", 1, "BBB"), ("gainer", 2, "CCC"), ("loser", 1, "AAA"), ("loser", 2, "BBB")]
