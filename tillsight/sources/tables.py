"""Typed scans of the shop tables and the feeds.

Every table lives at ``<root>/<name>.parquet`` (a Parquet file or a folder of
part files). Reads check the file schema against the declared one before any
row is touched: a missing column or a column of another type fails the job
instead of being read as nulls. Integer widening (``int`` to ``bigint``) and
narrower decimals are accepted and cast; with ANSI casts a value that does not
fit fails the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight import schema as S
from tillsight.functions.dates import ntz

# Optional partition column of a published sale-header table: the calendar
# day of sale_date. Day-range reads filter on it so only the days wanted are
# opened (row-group statistics on zone-less timestamps are not used for
# skipping by the Parquet reader, while partition pruning always applies).
SALE_DAY = "sale_day"


class SchemaMismatch(ValueError):
    """A table's stored columns do not match its declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(stored, integral):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, (T.ByteType, T.ShortType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return stored.scale <= declared.scale and (
            stored.precision - stored.scale <= declared.precision - declared.scale
        )
    return False


def conform(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Project ``df`` onto ``declared``: check every column, cast, drop extras.

    Extra columns (such as a password hash) are never carried.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(
        [
            (F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in declared.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Read one table under its declared schema."""
    declared = declared or S.ALL_TABLES[name]
    raw = spark.read.parquet(table_path(root, name))
    return conform(raw, declared, name)


class ShopTables:
    """The four shop tables (and the feeds), read lazily on first use.

    Build it from a folder with :func:`load_tables`, or from DataFrames with
    :meth:`of`. Every table is conformed to its declared schema when used.
    """

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]):
        self._loaders = dict(loaders)
        self._raw: dict[str, DataFrame] = {}
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **frames: DataFrame) -> "ShopTables":
        return cls({name: (lambda d=df: d) for name, df in frames.items()})

    def raw(self, name: str) -> DataFrame:
        """The table as stored, before projection onto its declared schema."""
        if name not in self._raw:
            if name not in self._loaders:
                raise KeyError(f"table {name} is not available")
            self._raw[name] = self._loaders[name]()
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = conform(self.raw(name), S.ALL_TABLES[name], name)
        return self._cache[name]

    def replace(self, **frames: DataFrame) -> "ShopTables":
        """A copy with some tables swapped for new snapshots."""
        loaders = dict(self._loaders)
        for name, df in frames.items():
            loaders[name] = (lambda d=df: d)
        return ShopTables(loaders)

    def sales_in_days(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Sale headers dated on a calendar day from ``first`` to ``last`` (either end open).

        The bounds are zone-less timestamp literals; when the stored table
        is partitioned by :data:`SALE_DAY`, the same range also prunes
        partitions, so days outside it are never read.
        """
        raw = self.raw("sale_headers")
        cond = F.lit(True)
        if first is not None:
            cond = cond & (F.col("sale_date") >= ntz(first))
        if last is not None:
            cond = cond & (F.col("sale_date") < ntz(last + dt.timedelta(days=1)))
        if SALE_DAY in raw.columns:
            if first is not None:
                cond = cond & (F.col(SALE_DAY) >= F.lit(first))
            if last is not None:
                cond = cond & (F.col(SALE_DAY) <= F.lit(last))
        return conform(raw.where(cond), S.SALE_HEADERS, "sale_headers")

    def lines_in_days(self, first: dt.date, last: dt.date, with_day: bool = False) -> DataFrame:
        """Sale lines whose sale is dated from ``first`` to ``last``; ``with_day`` adds ``day``.

        When the stored lines carry the :data:`SALE_DAY` partition column
        (their sale's day, set when the tables were published) the range
        prunes line partitions directly and no join is needed. Otherwise the
        lines are joined to the headers of the range.
        """
        raw = self.raw("sale_items")
        if SALE_DAY in raw.columns:
            kept = raw.where((F.col(SALE_DAY) >= F.lit(first)) & (F.col(SALE_DAY) <= F.lit(last)))
            if not with_day:
                return conform(kept, S.SALE_ITEMS, "sale_items")
            dated = T.StructType(S.SALE_ITEMS.fields + [T.StructField("day", T.DateType())])
            return conform(kept.withColumn("day", F.col(SALE_DAY)), dated, "sale_items")
        headers = self.sales_in_days(first, last)
        if with_day:
            days = headers.select("sale_id", F.to_date("sale_date").alias("day"))
            return self.sale_items.join(days, "sale_id").select(*S.SALE_ITEMS.fieldNames(), "day")
        return self.sale_items.join(headers.select("sale_id"), "sale_id", "left_semi")

    @property
    def staff(self) -> DataFrame:
        return self.table("staff")

    @property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @property
    def sale_headers(self) -> DataFrame:
        return self.table("sale_headers")

    @property
    def sale_items(self) -> DataFrame:
        return self.table("sale_items")


def load_tables(spark: SparkSession, root: str) -> ShopTables:
    """Shop tables and feeds under ``root``, each read on first use."""
    loaders = {name: (lambda n=name: spark.read.parquet(table_path(root, n))) for name in S.ALL_TABLES}
    return ShopTables(loaders)
