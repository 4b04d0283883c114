"""Live views kept current by Structured Streaming.

Each view is a streaming aggregate whose state is keyed by something bounded
(a calendar day, a product, or nothing). Views keyed by day or product run
in update mode and write only the changed rows per refresh
(:class:`ChangelogSink`; readers take each key's newest row); views that need
the whole state at once (rankings, the headline figures, the forecast) run
in complete mode (:class:`SnapshotSink`; readers take the newest snapshot).
Either way a batch overwrites one of a fixed number of partitions in turn: a
re-executed batch rewrites its own (idempotent), and output that newer
batches replaced is overwritten, so storage stays bounded. The checkpoint holds source offsets
and state, so a stopped query resumes without loss or double counting.

Views that depend on the date take it from an ``as_of`` given at the start, or with
``as_of=None`` anew at each refresh: the day of the newest sale so far.

Sale headers arrive in file order with some sales keyed in days late; no
watermark is used, so a late sale still lands on its own day (the state is
one row per day). Stock movements are de-duplicated on ``movement_id``
without a watermark because a redelivered copy may arrive arbitrarily late;
that state grows with the number of distinct movements, so large feeds
should run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``). Voids carry their sale's
original time, so no movement is dropped for lateness.

``trigger`` defaults to a 30-second processing-time refresh; the ``run_*``
helpers use ``availableNow`` to drain the input once and return the final
snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight import schema as S
from tillsight.functions.dates import utc_trailing_window
from tillsight.operators import charts, rolling
from tillsight.sources.tables import read_table, table_path

REFRESH = {"processingTime": "30 seconds"}
DRAIN = {"availableNow": True}


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream with its declared schema.

    A table stored as a folder is streamed file by file in arrival order; a
    table stored as a single file is picked out of ``root`` by name. Partition
    columns of a published layout are projected away.
    """
    reader = spark.readStream.schema(S.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    files = spark.read.schema(S.ALL_TABLES[name]).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet")
    columns = S.ALL_TABLES[name].fieldNames()
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root).select(*columns)
    return reader.parquet(path).select(*columns)


class SnapshotSink:
    """``foreachBatch`` sink writing each batch's result as a whole, in turn to one of two slots.

    The previous snapshot stays readable while the next is written over the one before it.
    """

    slots = 2

    def __init__(self, folder: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        self.folder = folder.rstrip("/")
        self.transform = transform

    @property
    def path(self) -> str:
        return f"{self.folder}/snapshots"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.transform is None:
            return self._write(batch, batch_id)
        held = batch.persist()  # a view may read the state's rows more than once
        self._write(self.transform(held, batch_id), batch_id)
        held.unpersist()

    def _write(self, out: DataFrame, batch_id: int) -> None:
        marks = {"batch_id": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % self.slots)}
        (
            out.withColumns(marks)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(self.path)
        )


class ChangelogSink(SnapshotSink):
    """``foreachBatch`` sink for update mode: each batch's changed rows, in turn to one of ``2 * keep`` slots.

    Readers take, per key, the row of the newest batch (:func:`latest_rows`).
    Only keys whose state changed are written per refresh. Every ``keep``
    batches the newest row of every key is written again, before the slots that
    hold older ones are reused.
    """

    def __init__(self, folder: str, keys: list[str], transform: Callable[[DataFrame, int], DataFrame] | None = None, keep: int = 100):
        super().__init__(folder, transform)
        self.keys = keys
        self.keep = keep
        self.slots = 2 * keep

    @property
    def path(self) -> str:
        return f"{self.folder}/changes"

    def _write(self, out: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % self.keep == 0:
            older = out.sparkSession.read.parquet(self.path).where(F.col("batch_id") < batch_id).drop("slot")
            both = older.unionByName(out.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            out = _newest(both, self.keys)
        super()._write(out, batch_id)


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in (*keys, "batch_id", "slot")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest batch of a changelog table."""
    return _newest(spark.read.parquet(path), keys)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot of a snapshot table."""
    snaps = spark.read.parquet(path)
    newest = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(F.broadcast(newest), "batch_id").drop("batch_id", "slot")


def _start(agg: DataFrame, sink: SnapshotSink, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    mode = "update" if isinstance(sink, ChangelogSink) else "complete"
    return (
        agg.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def _drain(spark: SparkSession, query: StreamingQuery, sink: SnapshotSink, empty: DataFrame) -> DataFrame:
    query.awaitTermination()
    try:
        spark.read.parquet(sink.path).schema
    except AnalysisException:
        sink(empty, -1)
    if isinstance(sink, ChangelogSink):
        return latest_rows(spark, sink.path, sink.keys)
    return latest_snapshot(spark, sink.path)


# Daily sales ---------------------------------------------------------------------


def daily_sales_state(headers: DataFrame) -> DataFrame:
    """Count and revenue per calendar day of ``sale_date`` (works on streams)."""
    return headers.groupBy(F.to_date("sale_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("total_amount").cast(S.MONEY_SUM).alias("revenue")
    )


def start_daily_sales(headers: DataFrame, folder: str, trigger: dict = REFRESH) -> tuple[StreamingQuery, SnapshotSink]:
    """Keep the per-day count and revenue current from a stream of sale headers.

    Runs in update mode: each refresh writes only the days that changed.
    """
    sink = ChangelogSink(folder, ["day"])
    return _start(daily_sales_state(headers), sink, f"{folder}/checkpoint", trigger, "live_daily_sales"), sink


def run_daily_sales(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, root, "sale_headers", max_files_per_trigger)
    query, sink = start_daily_sales(stream, folder, DRAIN)
    empty = daily_sales_state(spark.createDataFrame([], S.SALE_HEADERS))
    return _drain(spark, query, sink, empty)


# Dashboard figures -----------------------------------------------------------------


def _newest_day(daily: DataFrame) -> dt.date | None:
    """The day of the newest sale so far, one value from the totals per day."""
    return daily.agg(F.max("day")).first()[0]


def kpi_view(daily: DataFrame, inventory: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The headline figures from the totals per day."""
    today = F.col("day") == F.lit(as_of or _newest_day(daily)).cast("date")
    stock = inventory.agg(
        F.count_if(F.col("quantity") < 10).alias("low_stock"), F.count(F.lit(1)).alias("total_products")
    )
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(S.MONEY_SUM)
    figures = daily.agg(
        F.coalesce(F.sum(F.when(today, F.col("sales_count"))), F.lit(0)).cast("bigint").alias("today_sales"),
        money(F.when(today, F.col("revenue"))).alias("today_revenue"),
        money("revenue").alias("total_revenue"),
    )
    return figures.crossJoin(stock)


def start_dashboard_kpis(headers: DataFrame, inventory: DataFrame, folder: str, as_of: dt.date | None = None,
                         trigger: dict = REFRESH) -> tuple[StreamingQuery, SnapshotSink]:
    """Keep the dashboard figures current; inventory is read as a snapshot per batch."""
    sink = SnapshotSink(folder, lambda batch, _id: kpi_view(batch, inventory, as_of))
    return _start(daily_sales_state(headers), sink, f"{folder}/checkpoint", trigger, "live_dashboard_kpis"), sink


def run_dashboard_kpis(spark, root, folder, as_of, max_files_per_trigger=None):
    stream = stream_table(spark, root, "sale_headers", max_files_per_trigger)
    inventory = read_table(spark, root, "inventory")
    query, sink = start_dashboard_kpis(stream, inventory, folder, as_of, DRAIN)
    empty = daily_sales_state(spark.createDataFrame([], S.SALE_HEADERS))
    return _drain(spark, query, sink, empty)


# Stock movements ---------------------------------------------------------------------


def valid_movement():
    """A sale lowers stock (quantity > 0, subtotal >= 0); a void returns it (both <= 0, quantity < 0)."""
    q, s = F.col("quantity"), F.col("subtotal")
    return ((F.col("kind") == "sale") & (q > 0) & (s >= 0)) | ((F.col("kind") == "void") & (q < 0) & (s <= 0))


def start_ingest(movements: DataFrame, folder: str, trigger: dict = REFRESH) -> StreamingQuery:
    """Land movements: each movement id once, valid rows appended, others quarantined.

    Both outputs are partitioned by batch id and overwritten per partition,
    so a re-executed batch writes the same files again.
    """
    unique = movements.dropDuplicates(["movement_id"])
    landed, quarantine = f"{folder}/movements", f"{folder}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_valid", F.coalesce(valid_movement(), F.lit(False))).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).persist()
        for path, keep in ((landed, F.col("_valid")), (quarantine, ~F.col("_valid"))):
            (
                tagged.where(keep)
                .drop("_valid")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )
        tagged.unpersist()

    return (
        unique.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .queryName("ingest_stock_movements")
        .trigger(**trigger)
        .start()
    )


def run_ingest(spark, root, folder, max_files_per_trigger=None) -> DataFrame:
    query = start_ingest(stream_table(spark, root, "stock_movements", max_files_per_trigger), folder, DRAIN)
    query.awaitTermination()
    columns = [f.name for f in S.STOCK_MOVEMENTS.fields]
    try:
        return spark.read.parquet(f"{folder}/movements").select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], S.STOCK_MOVEMENTS)


def ranking_state(movements: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    recent = movements.where(utc_trailing_window("event_time", as_of, days)).dropDuplicates(["movement_id"])
    return recent.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )


def rank_products(state: DataFrame, inventory: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products per metric from per-product net totals (bounded by the catalogue)."""
    named = state.join(inventory.select("product_id", "name"), "product_id")
    metrics = named.select(
        "product_id",
        "name",
        F.explode(
            F.array(
                F.struct(F.lit("units").alias("metric"), F.col("units").cast(S.MONEY_SUM).alias("value")),
                F.struct(F.lit("revenue").alias("metric"), F.col("revenue").cast(S.MONEY_SUM).alias("value")),
            )
        ).alias("_m"),
    ).select("product_id", "name", "_m.metric", "_m.value")
    order = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col("product_id").asc())
    return (
        metrics.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("metric", F.col("position").cast("int"), "product_id", "name", "value")
    )


def start_product_rankings(movements, inventory, folder, as_of, trigger: dict = REFRESH):
    """Keep the trailing 30-day top five by units and by revenue current."""
    sink = SnapshotSink(folder, lambda batch, _id: rank_products(batch, inventory))
    return _start(ranking_state(movements, as_of), sink, f"{folder}/checkpoint", trigger, "live_product_rankings"), sink


def run_product_rankings(spark, root, folder, as_of, max_files_per_trigger=None):
    stream = stream_table(spark, root, "stock_movements", max_files_per_trigger)
    inventory = read_table(spark, root, "inventory")
    query, sink = start_product_rankings(stream, inventory, folder, as_of, DRAIN)
    empty = ranking_state(spark.createDataFrame([], S.STOCK_MOVEMENTS), as_of)
    return _drain(spark, query, sink, empty)


def stock_state(movements: DataFrame, as_of: dt.date) -> DataFrame:
    week = utc_trailing_window("event_time", as_of, 7)
    return movements.dropDuplicates(["movement_id"]).groupBy("product_id").agg(
        F.sum("quantity").alias("net_units"),
        F.sum(F.when(week, F.col("quantity")).otherwise(F.lit(0))).alias("sold_7"),
    )


def stock_view(state: DataFrame, inventory: DataFrame) -> DataFrame:
    opening = inventory.select("product_id", "name", F.col("quantity").alias("opening_quantity"))
    joined = opening.join(state, "product_id")
    stock = (F.col("opening_quantity") - F.col("net_units")).cast("bigint")
    return joined.select(
        "product_id",
        "name",
        "opening_quantity",
        F.col("net_units").cast("bigint").alias("net_units"),
        stock.alias("stock"),
        (stock < 10).alias("is_low"),
        F.col("sold_7").cast("bigint").alias("sold_7"),
    )


def start_stock_alerts(movements, inventory, folder, as_of, trigger: dict = REFRESH):
    """Keep stock, low-stock flags and weekly units current from signed movements.

    Runs in update mode: each refresh writes only the products whose
    movements changed, joined to the opening stock.
    """
    sink = ChangelogSink(folder, ["product_id"], lambda batch, _id: stock_view(batch, inventory))
    return _start(stock_state(movements, as_of), sink, f"{folder}/checkpoint", trigger, "live_stock_alerts"), sink


def run_stock_alerts(spark, root, folder, as_of, max_files_per_trigger=None):
    stream = stream_table(spark, root, "stock_movements", max_files_per_trigger)
    inventory = read_table(spark, root, "inventory")
    query, sink = start_stock_alerts(stream, inventory, folder, as_of, DRAIN)
    empty = stock_state(spark.createDataFrame([], S.STOCK_MOVEMENTS), as_of)
    return _drain(spark, query, sink, empty)


# Forecast -------------------------------------------------------------------------


def start_sales_forecast(headers, folder, as_of: dt.date | None = None, trigger: dict = REFRESH):
    """Refit the forecast timeline after every micro-batch from the per-day counts."""

    def view(daily: DataFrame, _id: int) -> DataFrame:
        return charts.timeline_from_daily(daily.select("day", "sales_count"), as_of or _newest_day(daily))

    sink = SnapshotSink(folder, view)
    return _start(daily_sales_state(headers), sink, f"{folder}/checkpoint", trigger, "live_sales_forecast"), sink


def run_sales_forecast(spark, root, folder, as_of, max_files_per_trigger=None):
    stream = stream_table(spark, root, "sale_headers", max_files_per_trigger)
    query, sink = start_sales_forecast(stream, folder, as_of, DRAIN)
    empty = daily_sales_state(spark.createDataFrame([], S.SALE_HEADERS))
    return _drain(spark, query, sink, empty)


# Day by day ------------------------------------------------------------------------


def start_day_rollover(headers: DataFrame, folder: str, trigger: dict = REFRESH) -> tuple[StreamingQuery, SnapshotSink]:
    """Keep every day's figures and next-day forecast current as sales stream in.

    No date is fixed at the start: a day begins with its first sale. A sale keyed in late
    counts on its own day, and since each refresh derives all windows from the totals per day, it corrects
    every later day that looks back on it.
    """
    sink = SnapshotSink(folder, lambda daily, _id: rolling.day_figures(daily))
    return _start(daily_sales_state(headers), sink, f"{folder}/checkpoint", trigger, "live_day_rollover"), sink


def run_day_rollover(spark, root, folder, max_files_per_trigger=None) -> DataFrame:
    stream = stream_table(spark, root, "sale_headers", max_files_per_trigger)
    query, sink = start_day_rollover(stream, folder, DRAIN)
    empty = daily_sales_state(spark.createDataFrame([], S.SALE_HEADERS))
    return _drain(spark, query, sink, empty)


# Restocking --------------------------------------------------------------------------


def restocking_state(movements: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Units sold and received per product, each movement and delivery once, however the feeds interleave."""
    nothing = F.lit(0).cast("int")
    sold = movements.select(F.lit("sold").alias("feed"), F.col("movement_id").alias("id"), "product_id", F.col("quantity").alias("sold"), nothing.alias("received"))
    received = deliveries.select(F.lit("received").alias("feed"), F.col("delivery_id").alias("id"), "product_id", nothing.alias("sold"), F.col("quantity").alias("received"))
    return sold.unionByName(received).dropDuplicates(["feed", "id"]).groupBy("product_id").agg(
        F.sum("sold").cast("bigint").alias("units_sold"), F.sum("received").cast("bigint").alias("units_received")
    )


def restocking_view(totals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every product's stock after all that was sold and received so far, with a low-stock flag."""
    none = F.lit(0).cast("bigint")
    opening = inventory.select("product_id", "name", F.col("quantity").alias("opening_quantity"))
    moved = opening.join(totals, "product_id", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("units_sold", "units_received")}
    )
    stock = F.col("opening_quantity") - F.col("units_sold") + F.col("units_received")
    return moved.withColumn("stock", stock.cast("bigint")).withColumn("is_low", F.col("stock") < 10)


def start_restocking(movements: DataFrame, deliveries: DataFrame, inventory: DataFrame, folder: str,
                     trigger: dict = REFRESH) -> tuple[list[StreamingQuery], ChangelogSink]:
    """Keep stock current from sales and deliveries, and set aside deliveries of unknown products.

    One query holds the totals per product, a second appends each delivery of a product outside ``inventory``
    to the table ``quarantine``, as delivered and once per id. Read the stock with
    ``restocking_view(latest_rows(...), inventory)``.
    """
    sink = ChangelogSink(f"{folder}/stock", ["product_id"])
    totals = _start(restocking_state(movements, deliveries), sink, f"{folder}/stock/checkpoint", trigger, "live_restocking")
    unknown = deliveries.dropDuplicates(["delivery_id"]).join(inventory.select("product_id"), "product_id", "left_anti")

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(*S.STOCK_DELIVERIES.fieldNames(), F.lit(batch_id).cast("bigint").alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{folder}/quarantine")
        )

    quarantine = (
        unknown.writeStream.outputMode("append")
        .foreachBatch(set_aside)
        .option("checkpointLocation", f"{folder}/quarantine_checkpoint")
        .queryName("restocking_quarantine")
        .trigger(**trigger)
        .start()
    )
    return [totals, quarantine], sink


def run_restocking(spark, root, folder, max_files_per_trigger=None) -> DataFrame:
    feeds = [stream_table(spark, root, name, max_files_per_trigger) for name in ("stock_movements", "stock_deliveries")]
    inventory = read_table(spark, root, "inventory")
    (totals, quarantine), sink = start_restocking(*feeds, inventory, folder, DRAIN)
    quarantine.awaitTermination()
    empty = restocking_state(*[spark.createDataFrame([], S.ALL_TABLES[name]) for name in ("stock_movements", "stock_deliveries")])
    return restocking_view(_drain(spark, totals, sink, empty), inventory)


# Reference SQL for the drained views over the whole tables (business date
# 2024-06-30; movement times are UTC instants).

LIVE_DAILY_SALES_SQL = """
SELECT CAST(sale_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM sale_headers GROUP BY 1 ORDER BY 1
"""

INGEST_STOCK_MOVEMENTS_SQL = """
SELECT DISTINCT movement_id, kind, sale_id, product_id, quantity, subtotal,
       timezone('UTC', event_time) AS event_time, timezone('UTC', arrived_at) AS arrived_at
FROM stock_movements
WHERE (kind = 'sale' AND quantity > 0 AND subtotal >= 0) OR (kind = 'void' AND quantity < 0 AND subtotal <= 0)
"""

LIVE_STOCK_ALERTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
per AS (
  SELECT product_id, sum(quantity) AS net,
         sum(CASE WHEN event_time >= TIMESTAMPTZ '2024-06-23 00:00:00+00'
                   AND event_time < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN quantity ELSE 0 END) AS s7
  FROM m GROUP BY 1
)
SELECT p.product_id, p.name, p.quantity AS opening_quantity, CAST(net AS BIGINT) AS net_units,
       CAST(p.quantity - net AS BIGINT) AS stock, p.quantity - net < 10 AS is_low, CAST(s7 AS BIGINT) AS sold_7
FROM inventory p JOIN per USING (product_id)
"""

LIVE_PRODUCT_RANKINGS_SQL = """
WITH m AS (
  SELECT DISTINCT * FROM stock_movements
  WHERE event_time >= TIMESTAMPTZ '2024-05-31 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), per AS (
  SELECT m.product_id, p.name, sum(m.quantity) AS units, sum(m.subtotal) AS revenue
  FROM m JOIN inventory p USING (product_id) GROUP BY 1, 2
), ranked AS (
  SELECT 'units' AS metric, product_id, name, CAST(units AS DECIMAL(20,2)) AS value,
         row_number() OVER (ORDER BY units DESC, product_id) AS position FROM per
  UNION ALL
  SELECT 'revenue', product_id, name, CAST(revenue AS DECIMAL(20,2)),
         row_number() OVER (ORDER BY revenue DESC, product_id) FROM per
)
SELECT metric, CAST(position AS INTEGER) AS position, product_id, name, value FROM ranked WHERE position <= 5
"""

LIVE_RESTOCKING_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS n FROM (SELECT DISTINCT movement_id, product_id, quantity FROM stock_movements) GROUP BY 1),
r AS (SELECT product_id, sum(quantity) AS n FROM (SELECT DISTINCT delivery_id, product_id, quantity FROM stock_deliveries) GROUP BY 1),
t AS (SELECT p.product_id, p.name, p.quantity AS opening_quantity, CAST(coalesce(s.n, 0) AS BIGINT) AS units_sold,
             CAST(coalesce(r.n, 0) AS BIGINT) AS units_received
      FROM inventory p LEFT JOIN s USING (product_id) LEFT JOIN r USING (product_id))
SELECT *, CAST(opening_quantity - units_sold + units_received AS BIGINT) AS stock,
       opening_quantity - units_sold + units_received < 10 AS is_low FROM t
"""
