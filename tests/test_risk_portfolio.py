"""Risk formulas, labels and bounds; portfolio index arithmetic; shuffled-input latest close."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.builders import clean_frame, closes_frame, trading_days
from tickframe.operators.portfolio import compounded_portfolio_index, portfolio_performance
from tickframe.operators.indicators import technical_indicators
from tickframe.operators.risk import risk_metrics, top_performers, with_risk_measures

# (mean return, deviation, min close, max close) -> expected annualised figures and labels.
RISK_CASES = [
    ((4.586753422099361e-4, 0.019994126355627428, 13.12, 702.1),
     (0.11558618623690389, 0.31739691611395415, 0.3641692164249173, 52.513719512195124,
      "Medium Risk", "Average Performer")),
    ((9.252365880440304e-4, 0.027746459445438673, 5.22, 1194.63),
     (0.23315962018709566, 0.4404613887310192, 0.5293531423011553, 227.8563218390805,
      "High Risk", "High Performer")),
    ((-5.873312432400365e-4, 0.03233289760240539, 1.62, 211.38),
     (-0.1480074732964892, 0.5132688373324873, -0.2883624769929532, 129.48148148148147,
      "High Risk", "Underperformer")),
]


@pytest.mark.parametrize("inputs,expected", RISK_CASES)
def test_risk_formulas(spark, inputs, expected):
    stats = spark.createDataFrame(
        [inputs], "avg_daily_return double, volatility double, min_price_period double, max_price_period double"
    )
    r = with_risk_measures(stats).first()
    got = (r["annualized_return"], r["annualized_volatility"], r["sharpe_ratio"], r["price_range_pct"])
    for g, e in zip(got, expected[:4]):
        assert math.isclose(g, e, rel_tol=1e-9)
    assert (r["risk_category"], r["performance_category"]) == expected[4:]


def test_label_bounds_are_strict(spark):
    from tickframe.functions import performance_category, risk_category

    exact = spark.createDataFrame([(0.2, 0.15), (0.4, 0.05)], "annualized_volatility double, annualized_return double")
    labels = exact.select(risk_category().alias("r"), performance_category().alias("p")).collect()
    assert [(x["r"], x["p"]) for x in labels] == [("Medium Risk", "Average Performer"), ("High Risk", "Underperformer")]


def test_one_bar_and_flat_symbols(spark):
    days = trading_days(dt.date(2024, 1, 1), 3)
    clean = clean_frame(
        spark,
        [("ONE", days[0], 10.0, 10.0, 10.0, 11.0, 5)]
        + [("FLAT", d, 10.0, 10.0, 10.0, 10.0, 5) for d in days],
    )
    risk = {r["symbol"]: r for r in risk_metrics(clean).collect()}
    one, flat = risk["ONE"], risk["FLAT"]
    assert one["volatility"] is None and one["sharpe_ratio"] == 0.0 and one["risk_category"] == "High Risk"
    assert flat["volatility"] == 0.0 and flat["sharpe_ratio"] == 0.0
    assert flat["risk_category"] == "Low Risk" and flat["performance_category"] == "Underperformer"


def test_current_price_ignores_row_order(spark):
    closes = [float(i) for i in range(1, 41)]
    clean = closes_frame(spark, "Z", closes).unionByName(closes_frame(spark, "Y", closes[::-1]))
    shuffled = clean.repartition(5).orderBy(F.rand(11))
    got = {r["symbol"]: r["current_price"] for r in risk_metrics(shuffled).collect()}
    assert got == {"Z": 40.0, "Y": 1.0}


def test_summed_and_compounded_index(spark):
    days = trading_days(dt.date(2024, 1, 1), 2)
    # Open-to-close returns of +0.1 then -0.1.
    clean = clean_frame(spark, [("S", days[0], 10.0, 11.0, 10.0, 11.0, 1), ("S", days[1], 10.0, 10.0, 9.0, 9.0, 1)])
    perf = portfolio_performance(technical_indicators(clean)).orderBy("trade_date").collect()
    assert [r["portfolio_value_normalized"] for r in perf] == pytest.approx([110.0, 100.0])
    comp = compounded_portfolio_index(portfolio_performance(technical_indicators(clean))).orderBy("trade_date")
    assert [r["compounded_index"] for r in comp.collect()] == pytest.approx([110.0, 99.0])


def test_top_performers_ties_by_symbol(spark):
    stats = spark.createDataFrame(
        [("B", 0.001), ("A", 0.001), ("C", None), ("D", 0.002)], "symbol string, avg_daily_return double"
    ).withColumns({"volatility": F.lit(0.01), "min_price_period": F.lit(1.0), "max_price_period": F.lit(2.0)})
    risk = with_risk_measures(stats)
    got = [(r["rank"], r["symbol"]) for r in top_performers(risk, 3).collect()]
    assert got == [(1, "D"), (2, "A"), (3, "B")]
