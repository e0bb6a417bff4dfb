"""Cleaning rules, quarantine and quality report on dirty raw bars."""

import math

from tests.builders import raw_frame
from tickframe.operators.clean import bar_quality_report, clean_bars, quarantine_bars

NAN = float("nan")

# Invented dirty rows: (Date, Open, High, Low, Close, Volume, Symbol).
DIRTY = [
    ("2024-01-02", 10.0, 11.0, 9.0, 10.5, 100.0, "AAA"),  # kept
    ("2024-01-03", 0.0, 11.0, 9.0, 10.5, 100.0, "AAA"),  # kept, zero open
    ("2024-01-04", None, None, None, 10.5, 3_000_000_000.0, "AAA"),  # kept, NULL open, big volume
    ("2019-02-30", 10.0, 11.0, 9.0, 10.5, 100.0, "AAA"),  # bad date
    ("N/A", 10.0, 11.0, 9.0, 10.5, 100.0, "AAA"),  # bad date
    ("", 10.0, 11.0, 9.0, 10.5, 100.0, "AAA"),  # bad date
    (None, 10.0, 11.0, 9.0, 10.5, 100.0, "AAA"),  # bad date
    ("2024-01-05", 10.0, 11.0, 9.0, None, 100.0, "AAA"),  # bad close
    ("2024-01-08", 10.0, 11.0, 9.0, NAN, 100.0, "AAA"),  # bad close
    ("2024-01-09", 10.0, 11.0, 9.0, 0.0, 100.0, "AAA"),  # bad close
    ("2024-01-10", 10.0, 11.0, 9.0, -1.0, 100.0, "AAA"),  # bad close
    ("2024-01-11", 10.0, 11.0, 9.0, 10.0, None, "BBB"),  # bad volume
    ("2024-01-12", 10.0, 11.0, 9.0, 10.0, 0.0, "BBB"),  # bad volume
    ("2024-01-15", 10.0, 11.0, 9.0, 10.0, -5.0, "BBB"),  # bad volume
    ("2024-01-16", 10.0, 11.0, 9.0, 10.0, NAN, "BBB"),  # bad volume
    ("2024-01-17", 10.0, 11.0, 9.0, 10.0, 7.9, "BBB"),  # kept, volume truncates to 7
    ("2024-01-17", 10.0, 11.0, 9.0, 10.0, 7.9, "BBB"),  # exact repeat, kept
    ("2024-13-07", 10.0, 11.0, 9.0, NAN, NAN, "BBB"),  # bad date wins over the other rules
]


def test_clean_rules(spark):
    rows = clean_bars(raw_frame(spark, DIRTY)).orderBy("symbol", "trade_date").collect()
    assert len(rows) == 5
    by = [(r["symbol"], str(r["trade_date"])) for r in rows]
    assert by == [("AAA", "2024-01-02"), ("AAA", "2024-01-03"), ("AAA", "2024-01-04"),
                  ("BBB", "2024-01-17"), ("BBB", "2024-01-17")]
    assert rows[0]["daily_return"] == 0.05 and math.isclose(rows[0]["price_range_pct"], 0.2)
    assert rows[1]["daily_return"] is None and rows[1]["price_range_pct"] is None
    assert rows[2]["daily_return"] is None and rows[2]["price_range"] is None
    assert rows[2]["volume"] == 3_000_000_000
    assert rows[3]["volume"] == 7
    for r in rows:
        for v in r:
            assert not (isinstance(v, float) and math.isnan(v))


def test_quarantine_and_report_agree_with_clean(spark):
    raw = raw_frame(spark, DIRTY)
    q = quarantine_bars(raw).collect()
    reasons = sorted(r["reason"] for r in q)
    assert reasons == ["bad_close"] * 4 + ["bad_date"] * 5 + ["bad_volume"] * 4
    assert len(q) + clean_bars(raw).count() == raw.count()
    assert [r["Date"] for r in q if r["reason"] == "bad_date" and r["Symbol"] == "BBB"] == ["2024-13-07"]
    report = {r["symbol"]: r.asDict() for r in bar_quality_report(raw).collect()}
    assert report["AAA"] == {"symbol": "AAA", "raw_rows": 11, "bad_date": 4, "bad_close": 4, "bad_volume": 0,
                             "kept": 3, "zero_open": 2}
    assert report["BBB"]["kept"] == 2 and report["BBB"]["bad_volume"] == 4 and report["BBB"]["bad_date"] == 1
