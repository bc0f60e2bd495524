"""Reports and streams over status changes, payments and reviews."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from mercato.operators import backlog, payments, revenue
from mercato.operators.risk_backtest import cancellation_risk_backtest
from mercato.plans import reports
from mercato.sources.schemas import PAYMENTS, PURCHASE_UNITS, STATUS_CHANGES
from mercato.sources.tables import Marketplace, read_raw
from mercato.streaming import order_status
from mercato.streaming.jobs_sql import STREAMING_ORDER_STATUS_SQL
from tests.compare import differences


def _changes(spark, rows):
    return spark.createDataFrame(rows, STATUS_CHANGES)


def test_backlog_by_hand(spark):
    def day(d, h=12):
        return datetime(2020, 1, d, h)

    changes = [
        ("a", 1, "Created", day(1)), ("a", 2, "shipped", day(3)), ("a", 3, "delivered", day(5)),
        ("b", 1, "created", day(2, 1)), ("b", 2, "approved", day(2, 9)), ("b", 2, "approved", day(2, 9)),  # one day, repeated
        ("c", 1, "approved", day(4)), ("c", 2, "created", day(2)),  # the higher number came first and stays
        ("d", 1, "canceled", day(6)),
    ]
    found = {(r[0].day, r[1]): r[2] for r in backlog.daily_order_backlog(_changes(spark, changes)).collect()}
    assert found == {
        (1, "created"): 1, (2, "created"): 2, (2, "approved"): 1, (3, "shipped"): 1, (3, "created"): 1, (3, "approved"): 1,
        (4, "shipped"): 1, (4, "created"): 1, (4, "approved"): 1, (5, "created"): 1, (5, "approved"): 1,
        (6, "created"): 1, (6, "approved"): 1,
    }
    assert backlog.daily_order_backlog(_changes(spark, [])).count() == 0


def test_reconciliation_reasons(spark):
    at = datetime(2020, 1, 1)
    paid = [("even", 1, "card", 1, D("6.00"), at), ("even", 2, None, None, D("5.00"), at), ("cent", 1, "card", 1, D("11.01"), at),
            ("bare", 1, "card", 1, D("1.00"), at), ("hole", 1, "card", 1, D("11.00"), at)]
    units = [(o, 1, "p", "s", at, D("10.00"), None if o.startswith("h") else D("1.00")) for o in ("even", "cent", "hole", "owed", "hush")]
    found = payments.payment_reconciliation(spark.createDataFrame(paid, PAYMENTS), spark.createDataFrame(units, PURCHASE_UNITS))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "cent": (D("11.01"), D("11.00"), "amount_differs"),
        "bare": (D("1.00"), None, "no_units"),
        "hole": (D("11.00"), None, "missing_freight"),
        "owed": (None, D("11.00"), "no_payment"),
        "hush": (None, None, "no_payment"),
    }


def test_mismatches_have_a_table_of_their_own(spark, data_root):
    found = reports.payment_reconciliation(spark, f"{data_root}/odd")
    assert found.inputFiles() and all(data_root not in f for f in found.inputFiles())


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_growth_effects_add_up(spark, data_root, dataset):
    rows = revenue.revenue_growth_drivers(Marketplace.from_folder(spark, f"{data_root}/{dataset}")).collect()
    split = [r for r in rows if r["buyers_effect"] is not None]
    assert split
    for r in split:
        total = r["buyers_effect"] + r["frequency_effect"] + r["order_value_effect"]
        assert abs(total - float(r["revenue_change"])) <= 0.02


# ---- current status from a stream -----------------------------------------------


def _arrivals(changes, folder, seed, parts):
    """Write the rows in another order, some of them twice, as ``parts`` files that arrive one after the other."""
    rows = changes.collect()
    rng = random.Random(seed)
    rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    step = -(-len(rows) // parts)
    for i in range(parts):
        part = changes.sparkSession.createDataFrame(rows[i * step : (i + 1) * step], STATUS_CHANGES)
        part.coalesce(1).write.mode("append").parquet(folder)
        yield


@pytest.mark.parametrize("seed,parts", [(1, 2), (2, 5)])
def test_status_table_whatever_the_order_of_arrival(spark, data_root, tmp_path, seed, parts):
    folder = f"{data_root}/odd"
    changes = read_raw(spark, f"{folder}/status_changes.parquet", "status_changes")
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    for _ in _arrivals(changes, source, seed, parts):  # a restart after every file
        order_status.start_order_status(spark, source, table, checkpoint, files_per_batch=1).awaitTermination()
    current = order_status.current_order_status(spark, table)
    assert current.count() == current.select("order_id").distinct().count()
    assert differences(current, folder, STREAMING_ORDER_STATUS_SQL) == []


def test_replayed_changes_count_once(spark, tmp_path):
    at = datetime(2020, 1, 1)
    source, table, checkpoint = (tmp_path / n for n in ("source", "table", "checkpoint"))

    def run():
        order_status.start_order_status(spark, str(source), str(table), str(checkpoint)).awaitTermination()

    _changes(spark, [("a", 1, "created", at), ("a", 3, "Shipped", at)]).coalesce(1).write.parquet(str(source))
    run()
    for commit in [p for p in (checkpoint / "commits").iterdir() if p.name.strip(".").startswith("0")]:
        commit.unlink()  # as if the job had stopped after writing the table, before noting that it had
    run()
    _changes(spark, [("a", 2, "approved", at + timedelta(days=9))]).coalesce(1).write.mode("append").parquet(str(source))
    run()
    assert [tuple(r) for r in order_status.current_order_status(spark, str(table)).collect()] == [("a", "shipped", at, 3)]


# ---- risk as of past dates ---------------------------------------------------------


@pytest.fixture(scope="module")
def records(spark, data_root):
    return [read_raw(spark, f"{data_root}/sf0.01/{n}.parquet", n) for n in ("status_changes", "payments")]


def test_risk_rows_and_outcomes(spark, records, data_root):
    sql = """
    WITH c AS (SELECT DISTINCT order_id, change_no, lower(order_status) AS s, changed_at AS t FROM status_changes),
    months AS (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2023-01-01', INTERVAL 1 MONTH)) AS snap),
    snaps AS (SELECT snap FROM months WHERE snap + INTERVAL 60 DAY <= (SELECT max(t) FROM c) ORDER BY snap DESC LIMIT 12),
    standing AS (SELECT snap, order_id, max_by(s, change_no) AS order_status FROM snaps JOIN c ON t < snap GROUP BY 1, 2)
    SELECT CAST(snap AS DATE) AS snapshot, order_id, order_status,
           CAST(EXISTS (SELECT 1 FROM c WHERE c.order_id = standing.order_id AND s = 'canceled'
                        AND t >= snap AND t < snap + INTERVAL 60 DAY) AS INT) AS canceled
    FROM standing WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable')"""
    scored = cancellation_risk_backtest(*records)
    assert differences(scored.drop("risk"), f"{data_root}/sf0.01", sql) == []
    rows = scored.collect()
    share = sum(r.canceled for r in rows) / len(rows)
    assert all(0 <= r.risk <= 1 for r in rows)
    assert sum((r.risk - r.canceled) ** 2 for r in rows) < sum((share - r.canceled) ** 2 for r in rows)


def test_risk_knows_nothing_of_the_future(records):
    changes, paid = records
    cut = date(2021, 5, 1)
    before = {(r.snapshot, r.order_id): r.risk for r in cancellation_risk_backtest(changes, paid).collect() if r.snapshot <= cut}
    late = F.col("changed_at") >= F.lit(cut).cast("timestamp_ntz")
    # From the cut on every change becomes a cancellation, and all payments change; both keep their dates.
    other = changes.withColumn("order_status", F.when(late, "canceled").otherwise(F.col("order_status")))
    repaid = paid.withColumn("payment_type", F.when(F.col("paid_at") >= F.lit(cut).cast("timestamp_ntz"), "barter").otherwise(F.col("payment_type")))
    after = {(r.snapshot, r.order_id): r.risk for r in cancellation_risk_backtest(other, repaid).collect() if r.snapshot <= cut}
    assert before and before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-12 for k in before)
