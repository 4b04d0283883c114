"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from tillsight.plans import __main__ as cli


def test_lists_every_job():
    names = cli.available()
    assert "top_products" in names and "post_sales" in names and "live_daily_sales" in names
    assert "as_of_date" not in names


def test_runs_a_job_to_parquet(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top")
    cli.main(["top_products", os.path.join(data_dir, "sf0.001"), "--out", out, "--param", "k=3",
              "--param", "as_of=2024-06-30"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3


def test_values():
    assert cli._value("3") == 3 and cli._value("2.5") == 2.5 and cli._value("None") is None
    assert cli._value("2024-06-30") == "2024-06-30"
