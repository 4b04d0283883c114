"""Large tables stay where they are when few ids are looked up in them, and no task's share grows with the table."""

from __future__ import annotations

import pytest
from tests.shop import shop
from tests.test_plans import plan_text
from tillsight import schema as S
from tillsight.operators import changes as ch


@pytest.fixture
def estimates_too_high(spark):
    """Spark plans as it does when it takes every table for a large one."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_voiding_does_not_shuffle_sales(spark, estimates_too_high):
    voids = spark.createDataFrame([(1, 4, 1, None), (2, 4, 1, None), (3, 99, 1, None)], S.FEEDS["sale_voids"])
    done = ch.void_sales(shop(spark), voids, materialize=lambda df: df.checkpoint())
    assert {tuple(r) for r in done.result.collect()} == {(4, "voided", 2, 8), (99, "unknown", 0, 0)}
    for name in ("sale_headers", "sale_items"):
        assert "Exchange hashpartitioning" not in plan_text(done.tables[name], "simple")


@pytest.mark.parametrize("change, feed", [
    (ch.delete_products, "product_changes"), (ch.apply_catalogue_changes, "product_changes"), (ch.delete_users, "user_changes"),
])
def test_deletions_look_for_sales_without_shuffling_them(spark, estimates_too_high, change, feed):
    schema = S.FEEDS[feed]
    # Made-up requests to delete product or account 2, which has sales.
    row = {"seq": 1, "op": "delete", "product_id": 2, "user_id": 2}
    done = change(shop(spark), spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames())], schema))
    assert [r.status for r in done.result.collect()] == ["refused"]
    joins = [line for line in done.result._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftSemi" in line]
    assert joins and all("rightHint=(strategy=broadcast)" in line for line in joins)
