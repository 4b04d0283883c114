"""Live views equal their batch twins after several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillsight import schema as S
from tillsight.operators import changes as ch
from tillsight.operators import charts, rolling, sales
from tillsight.sources.tables import load_tables, read_table
from tillsight.streaming import live

AS_OF = dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def feed_root(spark, data_dir):
    """A copy of two feeds split into several files, to stream in pieces."""
    src = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("sale_headers", "stock_movements", "stock_deliveries"):
        df = read_table(spark, src, name)
        df.repartition(4).write.parquet(f"{root}/{name}.parquet")
    read_table(spark, src, "inventory").write.parquet(f"{root}/inventory.parquet")
    return src, root


def _interrupt(start):
    """Run a live view until its first refresh is done, and stop it with input left."""
    queries = start({"processingTime": "0 seconds"})
    while any(query.lastProgress is None for query in queries):
        time.sleep(0.02)
    for query in queries:
        query.stop()
    assert all(query.exception() is None for query in queries)


def _restart(spark, start, stream_name, root, folder):
    first = start(live.stream_table(spark, root, stream_name, max_files_per_trigger=1), folder, live.DRAIN)
    first.awaitTermination()
    second = start(live.stream_table(spark, root, stream_name, max_files_per_trigger=1), folder, live.DRAIN)
    second.awaitTermination()


def test_live_daily_sales_equals_batch_after_restart(spark, feed_root):
    src, root = feed_root
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _restart(spark, lambda s, f, trig: live.start_daily_sales(s, f, trig)[0], "sale_headers", root, folder)
    got = live.latest_rows(spark, f"{folder}/changes", ["day"])
    want = sales.daily_counts(read_table(spark, src, "sale_headers"))
    assert_same_rows(got.collect(), want.collect())


def test_live_forecast_equals_batch(spark, feed_root):
    src, root = feed_root
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = live.run_sales_forecast(spark, root, folder, AS_OF, max_files_per_trigger=2)
    want = charts.forecast_timeline(load_tables(spark, src), AS_OF)
    assert_same_rows(got.collect(), want.collect())


def test_live_stock_alerts_equal_stock_deltas(spark, feed_root):
    src, root = feed_root
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = live.run_stock_alerts(spark, root, folder, AS_OF, max_files_per_trigger=1)
    t = load_tables(spark, src)
    deltas = ch.apply_stock_deltas(t.inventory, ch.movement_deltas(read_table(spark, src, "stock_movements")))
    moved = read_table(spark, src, "stock_movements").select("product_id").distinct()
    want = deltas.join(moved, "product_id", "left_semi").select("product_id", "old_quantity", "net_units", "new_quantity")
    assert_same_rows(got.select("product_id", "opening_quantity", "net_units", "stock").collect(), want.collect())


def test_ingest_lands_each_valid_movement_once(spark, feed_root):
    src, root = feed_root
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = live.run_ingest(spark, root, folder, max_files_per_trigger=1)
    raw = read_table(spark, src, "stock_movements")
    want = raw.dropDuplicates(["movement_id"]).where(live.valid_movement())
    assert_same_rows(got.collect(), want.collect())
    assert got.groupBy("movement_id").count().where("count > 1").count() == 0


def test_live_rankings_and_kpis(spark, feed_root):
    src, root = feed_root
    t = load_tables(spark, src)
    kpis = live.run_dashboard_kpis(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp"), AS_OF, 1)
    assert_same_rows(kpis.collect(), sales.dashboard_kpis(t, AS_OF).collect())
    ranks = live.run_product_rankings(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp"), AS_OF, 1)
    moves = read_table(spark, src, "stock_movements").dropDuplicates(["movement_id"])
    window = moves.where(F.col("event_time") >= F.lit("2024-05-31 00:00:00").cast("timestamp"))
    per = window.groupBy("product_id").agg(F.sum("quantity").alias("v")).join(t.inventory, "product_id")
    top = [r.product_id for r in per.orderBy(F.col("v").desc(), "product_id").limit(5).collect()]
    assert [r.product_id for r in ranks.where("metric = 'units'").orderBy("position").collect()] == top


def test_refresh_writes_only_changed_days(spark, feed_root):
    src, _ = feed_root
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    headers = read_table(spark, src, "sale_headers")
    early = headers.where(F.col("sale_date") < F.lit("2024-06-01").cast("timestamp_ntz"))
    late = headers.where(F.col("sale_date") >= F.lit("2024-06-01").cast("timestamp_ntz"))
    early.write.parquet(f"{root}/sale_headers.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live.start_daily_sales(live.stream_table(spark, root, "sale_headers"), folder, live.DRAIN)[0].awaitTermination()
    late.write.mode("append").parquet(f"{root}/sale_headers.parquet")
    live.start_daily_sales(live.stream_table(spark, root, "sale_headers"), folder, live.DRAIN)[0].awaitTermination()
    log = spark.read.parquet(f"{folder}/changes")
    newest = log.agg(F.max("batch_id")).first()[0]
    changed = {r.day for r in log.where(F.col("batch_id") == newest).collect()}
    assert changed == {r.day for r in sales.daily_counts(late).collect()}
    got = live.latest_rows(spark, f"{folder}/changes", ["day"])
    assert_same_rows(got.collect(), sales.daily_counts(headers).collect())


def test_day_rollover_resumes_with_input_left(spark, feed_root):
    src, root = feed_root
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    headers = live.stream_table(spark, root, "sale_headers", max_files_per_trigger=1)
    _interrupt(lambda trigger: [live.start_day_rollover(headers, folder, trigger)[0]])
    got = live.run_day_rollover(spark, root, folder, max_files_per_trigger=1)
    want = rolling.day_figures(sales.daily_counts(read_table(spark, src, "sale_headers")))
    assert_same_rows(got.collect(), want.select(*got.columns).collect())
    slots = spark.read.parquet(f"{folder}/snapshots").select("slot", "batch_id").distinct().collect()
    assert sorted(r.batch_id for r in slots) == [2, 3]


def test_late_sale_corrects_later_days(spark):
    root, folder = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sale = lambda i, day: (i, 1, dt.datetime(2024, 5, day, 9), Decimal("2.50"))
    for rows in ([sale(1, 3), sale(2, 5)], [sale(3, 1)]):
        spark.createDataFrame(rows, S.SALE_HEADERS).coalesce(1).write.mode("append").parquet(f"{root}/sale_headers.parquet")
        got = {r.day.day: (r.today_sales, r.sales_30, r.revenue_30) for r in live.run_day_rollover(spark, root, folder).collect()}
    assert got == {1: (1, 0, 0), 3: (1, 1, Decimal("2.50")), 5: (1, 2, Decimal("5.00"))}
    kpis = live.run_dashboard_kpis(spark, _with_inventory(spark, root), tempfile.mkdtemp(prefix="run-", dir="/tmp"), None).first()
    assert (kpis.today_sales, kpis.total_revenue) == (1, Decimal("7.50"))  # the newest sale's day is today


def _with_inventory(spark, root):
    spark.createDataFrame([(1, "Mint", None, Decimal("1.00"), 5)], S.INVENTORY).write.mode("ignore").parquet(f"{root}/inventory.parquet")
    return root


def test_restocking_in_any_order_and_after_a_stop(spark, feed_root):
    src, root = feed_root
    inventory = read_table(spark, src, "inventory")
    raw = {name: read_table(spark, src, name) for name in ("stock_movements", "stock_deliveries")}
    want = live.restocking_view(live.restocking_state(*raw.values()), inventory).collect()
    for files in ((1, 4), (4, 1)):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        feeds = [live.stream_table(spark, root, name, n) for name, n in zip(raw, files)]
        _interrupt(lambda trigger: live.start_restocking(*feeds, inventory, folder, trigger)[0])
        queries, sink = live.start_restocking(*feeds, inventory, folder, live.DRAIN)
        for query in queries:
            query.awaitTermination()
        got = live.restocking_view(live.latest_rows(spark, sink.path, ["product_id"]), inventory)
        assert_same_rows(got.collect(), want)
        unknown = raw["stock_deliveries"].join(inventory, "product_id", "left_anti").distinct().select(*S.STOCK_DELIVERIES.fieldNames())
        assert unknown.count() > 0
        assert_same_rows(spark.read.parquet(f"{folder}/quarantine").drop("batch_id").collect(), unknown.collect())


def test_changelog_reuses_its_slots(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink, newest = live.ChangelogSink(folder, ["k"], keep=3), {}
    for batch in range(15):
        changed = {0: batch} if batch else {0: 0, 1: 100, 2: 200}
        newest |= changed
        for _ in range(2):  # a batch that is run again changes nothing
            sink(spark.createDataFrame(list(changed.items()), "k int, v int"), batch)
        assert {r.k: r.v for r in live.latest_rows(spark, sink.path, ["k"]).collect()} == newest
    assert spark.read.parquet(sink.path).select("slot").distinct().count() == 6
