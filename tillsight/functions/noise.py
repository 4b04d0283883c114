"""Seeded, partition-independent random integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: int, low: int, high: int, *keys: Column) -> Column:
    """An integer in ``low..high`` (both included) drawn from ``seed`` and ``keys``.

    It is a hash of the seed and the keys, so the same inputs give the same
    value however the data is partitioned or re-executed.
    """
    span = high - low + 1
    return (F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(span))).cast("int")
