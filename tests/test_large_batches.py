"""Ids of large batches, numbers that don't fit, time zones and repeated seeding."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.shop import cart_frame, shop
from tillsight.functions.formats import export_datetime, list_datetime, receipt_datetime, recent_datetime, report_datetime
from tillsight.functions.ids import assign_dense_ids
from tillsight.operators.changes import post_sales, validate_cart_lines
from tillsight.plans import jobs


def test_ids_of_a_large_shuffled_batch_are_distinct_and_in_order(spark):
    n = 1_000_000
    rows = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.uuid().alias("other")).repartition(16)
    out = assign_dense_ids(rows, ["k"], spark.createDataFrame([(10,)], "base long"), "new_id")
    wrong = F.count_if(F.col("new_id") != F.col("k") + 11)
    assert tuple(out.agg(F.count_distinct("new_id"), F.min("new_id"), F.max("new_id"), wrong).first()) == (n, 11, n + 10, 0)


def test_a_number_that_does_not_fit_rejects_its_cart(spark):
    # Made-up till entries with numbers beyond their columns.
    at = "2024-04-28 15:00:00"
    carts = cart_frame(spark, [
        (1, 1, 2, at, "1", "1", "2.50"), (1, 2, 2, at, "99999999999999999999", "1", "1.00"),
        (2, 1, 2, at, "1", "1", "100000000.00"),
        (3, 1, 2, at, "1", "99999999999", "2.50"),
        (4, 1, 2, at, "1", "1", "60000000.00"), (4, 2, 2, at, "2", "1", "60000000.00"),
        (5, 1, 2, at, "1", "2", "5.00"),
    ])
    result = post_sales(shop(spark), carts).result.collect()
    assert {r.cart_id: r.status for r in result} == {1: "rejected", 2: "rejected", 3: "rejected", 4: "rejected", 5: "posted"}
    with pytest.raises(PySparkException, match="too large in row 1/2"):
        validate_cart_lines(carts.where("cart_id = 1")).collect()


def test_formats_do_not_depend_on_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        time = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
        formats = [f("t") for f in (export_datetime, list_datetime, report_datetime, recent_datetime, receipt_datetime)]
        assert list(time.select(*formats).first()) == [
            "2024-03-10 02:30:00", "2024-03-10 02:30", "Mar 10, 2024 2:30 AM", "Mar 10, 2:30 AM", "March 10, 2024 2:30 AM",
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_init_job_creates_absent_tables_and_adds_nothing_twice(spark):
    root, target = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    shop(spark).staff.where("username != 'admin'").write.parquet(f"{root}/staff.parquet")
    shop(spark).sale_headers.write.parquet(f"{root}/sale_headers.parquet")
    added = jobs.init_shop_tables(spark, root, target).collect()
    assert sorted(r.table_name for r in added) == ["inventory"] * 5 + ["staff"]
    assert spark.read.parquet(f"{target}/sale_items.parquet").count() == 0
    with pytest.raises(PySparkException):
        spark.read.parquet(f"{target}/sale_headers.parquet")
    assert jobs.init_shop_tables(spark, root, target).count() == 0
