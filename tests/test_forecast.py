"""The category demand forecast against a plain pandas computation of the same rule."""

import numpy as np
import pandas as pd
import pytest

from mercato.operators import forecast
from mercato.operators.quality import analysis_cutoff_month
from mercato.sources.tables import Marketplace


def _monthly(folder: str, end: pd.Period):
    p = pd.read_parquet(f"{folder}/purchases.parquet").drop_duplicates("order_id")
    u = pd.read_parquet(f"{folder}/purchase_units.parquet")
    c = pd.read_parquet(f"{folder}/catalog.parquet")
    p["month"] = p.order_purchase_timestamp.dt.to_period("M")
    p = p[p.month <= end]
    x = u[["order_id", "product_id"]].merge(p[["order_id", "month"]], on="order_id")
    x = x.merge(c[["product_id", "product_category_name"]], on="product_id", how="left")
    x["category"] = x.product_category_name.fillna("<none>")
    return x.groupby(["category", "month"]).order_id.nunique(), p.month.min()


def _candidates(folder: str, end: pd.Period, horizon=3, recent=3) -> pd.DataFrame:
    counts, first = _monthly(folder, end)
    rows = []
    for cat in counts.index.get_level_values(0).unique():
        s = counts[cat]

        def total(a, b):
            return int(s[(s.index >= a) & (s.index <= b)].sum())

        rec = total(end - (recent - 1), end)
        rec_ly = total(end - (recent - 1) - 12, end - 12)
        growth = rec / rec_ly if rec_ly > 0 else None
        for h in range(1, horizon + 1):
            target = end + h
            seasonal = int(s.get(target - 12, 0)) * growth if growth is not None and target - 12 >= first else None
            rows.append((cat, target, h, seasonal, rec / recent))
    return pd.DataFrame(rows, columns=["category", "month", "months_ahead", "seasonal", "level"])


def _brute(folder: str, through, horizon=3) -> pd.DataFrame:
    end = pd.Period(through, "M")
    trial = _candidates(folder, end - horizon, horizon)
    counts, _ = _monthly(folder, end)
    trial["actual"] = [int(counts.get((c, m), 0)) for c, m in zip(trial.category, trial.month)]
    seasonal_error = (trial.seasonal.fillna(trial.level) - trial.actual).abs().sum()
    level_error = (trial.level - trial.actual).abs().sum()
    use_seasonal = len(trial) > 0 and seasonal_error < level_error
    out = _candidates(folder, end, horizon)
    out["forecast_orders"] = out.seasonal.where(use_seasonal & out.seasonal.notna(), out.level)
    out["forecast_month"] = [m.to_timestamp().date() for m in out.month]
    return out[["category", "forecast_month", "months_ahead", "forecast_orders"]]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecast_matches_plain_computation(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    t = Marketplace.from_folder(spark, folder)
    through = analysis_cutoff_month(t).first()["through_month"]
    got = forecast.category_demand_forecast(t).toPandas()
    got["category"] = got.category.fillna("<none>")
    want = _brute(folder, through)
    assert len(want) > 0
    merged = want.merge(got, on=["category", "forecast_month", "months_ahead"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert np.allclose(merged.forecast_orders_x, merged.forecast_orders_y)
    assert set(got.method) <= {"seasonal", "level"}


def test_backtest_rows_are_the_forecast_beside_the_actuals(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t = Marketplace.from_folder(spark, folder)
    through = analysis_cutoff_month(t).first()["through_month"]
    start = (pd.Period(through, "M") - 3).to_timestamp().date()
    want = _brute(folder, start)
    got = forecast.category_forecast_backtest(t).toPandas()
    got["category"] = got.category.fillna("<none>")
    merged = want.merge(got, on=["category", "forecast_month", "months_ahead"], how="outer", indicator=True)
    assert len(want) > 0 and (merged["_merge"] == "both").all()
    assert np.allclose(merged.forecast_orders_x, merged.forecast_orders_y)

    p = pd.read_parquet(f"{folder}/purchases.parquet").drop_duplicates("order_id")
    u = pd.read_parquet(f"{folder}/purchase_units.parquet")
    c = pd.read_parquet(f"{folder}/catalog.parquet")
    x = u.merge(p[["order_id", "order_purchase_timestamp"]], on="order_id").merge(c, on="product_id", how="left")
    x["category"] = x.product_category_name.fillna("<none>")
    x["forecast_month"] = x.order_purchase_timestamp.dt.to_period("M").dt.to_timestamp().dt.date
    actual = x.groupby(["category", "forecast_month"]).order_id.nunique().rename("expected").reset_index()
    check = merged.merge(actual, on=["category", "forecast_month"], how="left").fillna({"expected": 0})
    assert (check.actual_orders == check.expected).all()
    assert np.allclose(check.abs_error, (check.forecast_orders_y - check.actual_orders).abs())


def test_seasonal_rule_wins_on_a_seasonal_series(spark):
    """Made-up orders of one category: 2 a month, 20 in November and December, January 2019 to November 2020."""
    from datetime import datetime as dt

    from tests import fixture

    orders, units = [], []
    for year, month in [(y, m) for y in (2019, 2020) for m in range(1, 13) if (y, m) <= (2020, 11)]:
        for i in range(20 if month >= 11 else 2):
            order = f"{year}-{month}-{i}"
            bought = dt(year, month, 1 + i, 10)
            orders.append((order, f"c-{order}", f"person-{order}", "SP", "delivered", bought, bought))
            units.append((order, "p1", "s1", "10.00", "1.00"))
    t = fixture.build(spark, orders=orders, units=units, sellers=["s1"])
    rows = sorted(forecast.category_demand_forecast(t).collect(), key=lambda r: r["months_ahead"])
    assert [r["method"] for r in rows] == ["seasonal"] * 3
    assert [r["forecast_orders"] for r in rows] == pytest.approx([20.0, 2.0, 2.0])
    assert [str(r["forecast_month"]) for r in rows] == ["2020-12-01", "2021-01-01", "2021-02-01"]
