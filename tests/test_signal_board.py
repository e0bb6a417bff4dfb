"""The streamed signal board over invented deliveries."""

import datetime as dt
import os

import pytest

from tests.builders import closes_frame, trading_days
from tickframe import schemas
from tickframe.streaming.signal_board import run_signal_board, signal_board

START = dt.date(2024, 1, 1)


def land(spark, folder, name, bars):
    rows = [(rid, 1, s, day, c, c, c, c, 10.0, dt.datetime(2024, 3, 1) + dt.timedelta(minutes=rid)) for rid, s, day, c in bars]
    spark.createDataFrame(rows, schemas.BAR_REVISIONS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_board_follows_corrections_and_equals_one_pass(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    days = trading_days(START, 8)
    history = closes_frame(spark, "A", [10.0, 10.0, 10.0, 9.0]).unionByName(closes_frame(spark, "QUIET", [1.0]))
    land(spark, landing, "one", [(1, "A", days[4], 12.0), (2, "A", days[5], 13.0), (3, "B", days[0], 5.0), (4, "C", days[0], None)])
    got = {r.symbol: r for r in run_signal_board(spark, landing, state, history).collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].trade_date, got["A"].close_price, got["A"].ma_signal, got["A"].signal_since) == (days[5], 13.0, "BUY", days[4])
    assert got["A"].ma_5 == pytest.approx(10.8)
    assert (got["B"].ma_signal, got["B"].rsi, got["B"].signal_since) == ("HOLD", 100.0, days[0])

    # A late correction of a stored day moves the turn back; B keeps its row.
    land(spark, landing, "two", [(5, "A", days[3], 11.0), (2, "A", days[5], 13.0)])
    again = run_signal_board(spark, landing, state, history)
    rows = {r.symbol: r for r in again.collect()}
    assert (rows["A"].signal_since, rows["A"].ma_5) == (days[3], pytest.approx(11.2))
    assert rows["B"] == got["B"]
    landed = spark.read.schema(schemas.BAR_REVISIONS).option("recursiveFileLookup", True).parquet(landing)
    whole = signal_board(history, landed)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, again.collect()))
