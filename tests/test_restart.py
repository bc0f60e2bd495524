"""Streaming jobs and the report batch resume after a stop without losing or repeating rows."""

import glob
import os
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from mercato.operators import cohorts, customers, quality
from mercato.plans import batch, reports
from mercato.sources.tables import Marketplace
from mercato.streaming import jobs
from tests import fixture
from tests.compare import differences
from mercato.streaming import jobs_sql


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Copy a Parquet table into ``parts`` files, each a slice of its rows (a stream's arrivals)."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_restart_and_replay(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    staged = str(tmp_path / "staged")
    _split(f"{folder}/purchases.parquet", staged, 4)
    source = str(tmp_path / "source")
    os.makedirs(source)
    for name in sorted(os.listdir(staged))[:2]:
        shutil.copy(f"{staged}/{name}", source)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.start_monthly_completeness(spark, source, out, ck, files_per_batch=1).awaitTermination()
    for name in sorted(os.listdir(staged))[2:]:
        shutil.copy(f"{staged}/{name}", source)
    # Forget the last commit so that batch is replayed after the restart.
    commits = sorted(glob.glob(f"{ck}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    jobs.start_monthly_completeness(spark, source, out, ck, files_per_batch=1).awaitTermination()
    result = jobs.monthly_completeness_result(spark, out)
    assert differences(result, folder, jobs_sql.STREAMING_MONTHLY_COMPLETENESS_SQL) == []


def test_sink_restart(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    staged = str(tmp_path / "staged")
    files = _split(f"{folder}/purchases.parquet", staged, 3)
    source = str(tmp_path / "source")
    os.makedirs(source)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    for path in files:
        shutil.copy(path, source)
        jobs.start_purchase_sink(spark, source, table, ck, files_per_batch=1).awaitTermination()
    assert differences(spark.read.parquet(table), folder, jobs_sql.STREAMING_PURCHASE_SINK_SQL) == []


def test_units_before_orders(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    orders, units = str(tmp_path / "orders"), str(tmp_path / "units")
    os.makedirs(orders)
    _split(f"{folder}/purchase_units.parquet", units, 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.start_order_revenue(spark, orders, units, out, ck).awaitTermination()
    _split(f"{folder}/purchases.parquet", orders, 2)
    jobs.start_order_revenue(spark, orders, units, out, ck).awaitTermination()
    assert differences(jobs.monthly_revenue_result(spark, out), folder, jobs_sql.STREAMING_MONTHLY_REVENUE_SQL) == []


def test_report_batch_restart(spark, data_root, tmp_path, monkeypatch):
    folder = f"{data_root}/sf0.001"
    whole = batch.run_report_batch(spark, folder, str(tmp_path / "whole"))
    expected = sorted(tuple(r) for r in whole.collect())
    assert len(expected) == len(batch.REPORTS)

    stopped = str(tmp_path / "stopped")
    reports = dict(batch.REPORTS)

    def stop(_t):
        raise KeyboardInterrupt("stopped")

    monkeypatch.setitem(batch.REPORTS, "seller_performance", stop)
    with pytest.raises(KeyboardInterrupt):
        batch.run_report_batch(spark, folder, stopped)
    monkeypatch.setattr(batch, "REPORTS", reports)
    again = batch.run_report_batch(spark, folder, stopped)
    assert sorted(tuple(r) for r in again.collect()) == expected
    for name, count in expected:
        assert spark.read.parquet(f"{stopped}/reports/{name}").count() == count


def test_batch_rejects_bad_input(spark, data_root, tmp_path):
    folder = str(tmp_path / "bad")
    os.makedirs(folder)
    for name in ("purchases", "buyers", "purchase_units", "merchants"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", folder)
    table = pq.read_table(f"{data_root}/sf0.001/catalog.parquet").drop(["product_weight_g"])
    pq.write_table(table, f"{folder}/catalog.parquet")
    with pytest.raises(batch.InputError):
        batch.run_report_batch(spark, folder, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out" / "reports")


def test_repeated_keys_must_be_copies(spark):
    def problems(*rows):
        return batch.key_problems(spark.createDataFrame(rows, "id string, no int, x int, y int"), "t", ("id", "no"))

    assert problems(("a", 1, 5, None), ("a", 1, 5, None), ("b", 1, None, 5)) == []
    assert problems(("a", 1, 5, None), ("a", 1, None, 5)) == ["t has rows that share a key but differ"]
    assert problems(("a", None, 5, 5), ("a", None, 5, 5), ("b", 1, 5, 5)) == ["t has 2 rows with a NULL key"]


def test_batch_shares_what_its_reports_need(spark):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    t = fixture.build(spark)
    assert plan(quality.freight_consistency(t)).count("Exchange hashpartitioning") == 1
    stored = replace(t, attributed=t.delivered_with_person("order_purchase_timestamp").drop("customer_id").localCheckpoint())
    assert "Join" in plan(customers.customer_frequency(t)) and "Join" not in plan(customers.customer_frequency(stored))
    for report in (customers.customer_frequency, customers.rfm_segments, cohorts.retention_matrix):
        assert sorted(map(tuple, report(stored).collect())) == sorted(map(tuple, report(t).collect()))


def test_batch_refuses_to_go_on_with_other_input(spark, data_root, tmp_path, monkeypatch):
    folder, out = str(tmp_path / "raw"), str(tmp_path / "out")
    for name in ("purchases", "buyers", "purchase_units", "catalog", "merchants"):
        _split(f"{data_root}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet", 1)

    def stop(_t):
        raise KeyboardInterrupt("stopped")

    with monkeypatch.context() as m:
        m.setitem(batch.REPORTS, "revenue_growth", stop)
        with pytest.raises(KeyboardInterrupt):
            batch.run_report_batch(spark, folder, out)
    _split(f"{data_root}/odd/merchants.parquet", f"{folder}/merchants.parquet", 2)
    with pytest.raises(batch.InputError):
        batch.run_report_batch(spark, folder, out)


@pytest.mark.parametrize("name", ["load_purchases", "load_catalog", "orphan_unit_quarantine"])
def test_load_jobs_write_their_table(spark, data_root, name):
    df = getattr(reports, name)(spark, f"{data_root}/odd")
    (folder,) = {os.path.dirname(f) for f in df.inputFiles()}
    assert folder.startswith("file:") and data_root not in folder
    assert spark.read.parquet(folder).count() == df.count() > 0


def test_clean_tables_round_trip(spark, data_root, tmp_path):
    from mercato.sources.tables import write_clean_tables

    t = Marketplace.from_folder(spark, f"{data_root}/odd")
    paths = write_clean_tables(t, str(tmp_path / "clean"))
    back = Marketplace.from_paths(spark, paths, clean=True)
    assert back.purchases.count() == t.orders().count()
    assert back.purchase_units.count() == t.purchase_units.count()
    assert back.purchase_units.agg({"price": "sum"}).first()[0] == t.purchase_units.agg({"price": "sum"}).first()[0]
