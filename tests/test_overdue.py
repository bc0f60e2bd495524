"""Alerts for overdue orders while purchases and status changes stream in."""

import random
from datetime import datetime

import pytest

from mercato.sources.schemas import PURCHASES, STATUS_CHANGES
from mercato.sources.tables import read_raw
from mercato.streaming import overdue
from mercato.streaming.jobs_sql import STREAMING_OVERDUE_ORDERS_SQL
from tests.compare import differences


def _deal(spark, df, schema, folder, rng, parts):
    """Write the rows shuffled, a fifth of them twice, as files that arrive one after the other."""
    rows = df.collect()
    rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    step = -(-len(rows) // parts)
    for i in range(parts):
        spark.createDataFrame(rows[i * step : (i + 1) * step], schema).coalesce(1).write.mode("append").parquet(folder)
        yield


@pytest.mark.parametrize("seed,parts", [(3, 2), (4, 4)])
def test_alerts_whatever_the_order_of_arrival(spark, data_root, tmp_path, seed, parts):
    folder, rng = f"{data_root}/odd", random.Random(seed)
    bought, changed, output, checkpoint = (str(tmp_path / n) for n in ("bought", "changed", "output", "checkpoint"))
    orders = _deal(spark, read_raw(spark, f"{folder}/purchases.parquet", "purchases"), PURCHASES, bought, rng, parts)
    changes = _deal(spark, read_raw(spark, f"{folder}/status_changes.parquet", "status_changes"), STATUS_CHANGES, changed, rng, parts)
    for _ in zip(orders, changes, strict=True):  # a restart after every pair of files
        overdue.start_overdue_alerts(spark, bought, changed, output, checkpoint, files_per_batch=1).awaitTermination()
    assert differences(overdue.overdue_orders(spark, output), folder, STREAMING_OVERDUE_ORDERS_SQL) == []


def test_alerts_are_raised_and_withdrawn(spark, tmp_path):
    bought, changed, output, checkpoint = (tmp_path / n for n in ("bought", "changed", "output", "checkpoint"))

    def day(d):
        return datetime(2020, 1, d, 12)

    def arrive(*rows):
        spark.createDataFrame(rows, STATUS_CHANGES).coalesce(1).write.mode("append").parquet(str(changed))
        overdue.start_overdue_alerts(spark, str(bought), str(changed), str(output), str(checkpoint)).awaitTermination()
        return {r["order_id"]: (r["order_status"], r["delivered_at"]) for r in overdue.overdue_orders(spark, str(output)).collect()}

    promised = datetime(2020, 1, 10)
    orders = [(o, o, None, day(1), None, None, None, promised) for o in ("a", "b", "silent")]
    spark.createDataFrame(orders, PURCHASES).coalesce(1).write.parquet(str(bought))
    assert arrive(("a", 1, "Shipped", day(2)), ("b", 1, "created", day(10)), ("stray", 1, "created", day(3))) == {}
    # Another order's change moves the clock past the promised day.
    assert arrive(("other", 1, "created", day(11))) == {"a": ("shipped", None), "b": ("created", None)}
    assert arrive(("a", 3, "Delivered", day(12)), ("b", 2, "delivered", day(9))) == {"a": ("shipped", day(12))}
    for commit in [p for p in (checkpoint / "commits").iterdir() if p.name.strip(".").startswith("2")]:
        commit.unlink()  # as if the job had stopped before noting that it had finished
    assert arrive(("a", 2, "canceled", day(8))) == {}
