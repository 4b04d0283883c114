"""Publishing, creating and seeding shop tables in a folder, and run folders.

Jobs that write take their output folder from the session's
``spark.checkpoint.dir``, the shared folder a cluster names for lineage
cuts, and write every run to a fresh sub-folder: inputs are never
overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import schema as S
from tillsight.sources.tables import SALE_DAY, read_table, table_path

# The default administrator and the five sample products a new shop starts with.
SEED_ADMIN = ("admin", "System Administrator", "Admin")
SEED_PRODUCTS = [
    ("Chocolate Bar", "Delicious milk chocolate bar", "2.50", 100),
    ("Gummy Bears", "Colorful fruit-flavored gummy bears", "1.75", 150),
    ("Lollipop", "Classic round lollipop", "0.75", 200),
    ("Caramel Candy", "Soft caramel candy", "1.25", 80),
    ("Mint Candy", "Refreshing mint candy", "0.50", 120),
]


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A session without one uses a folder in its warehouse, which every executor
    can reach as well.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where it outlives its executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/tillsight/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    path = table_path(root, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Sort order on request: sale headers by time; lines by sale id, which rises with
# time, so that reads of a range of ids skip most row groups.
LAYOUT = {"sale_headers": ["sale_date", "sale_id"], "sale_items": ["sale_id", "sale_item_id"]}


def publish_tables(
    spark: SparkSession, source: str, target: str, layout: bool = False, partition_days: bool = False
) -> DataFrame:
    """Read the four shop tables from ``source`` under their declared schemas
    and write them to ``target``.

    With ``layout`` the fact tables are range-partitioned and sorted on
    :data:`LAYOUT` before writing (every row kept as read). With
    ``partition_days`` the sale headers, and the lines under their sale's
    day, are also written in one folder per calendar day (the ``sale_day``
    partition column; lines whose sale is missing land in the null
    partition), which lets day-range reads skip every other day; reads
    project the column away again.
    Returns ``table_name, row_count``: the rows written, counted from the
    written files.
    """
    counts = None
    for name in S.SHOP_TABLES:
        df = read_table(spark, source, name)
        partition_by = None
        if partition_days and name == "sale_headers":
            df = df.withColumn(SALE_DAY, F.to_date("sale_date"))
            partition_by = [SALE_DAY]
        if partition_days and name == "sale_items":
            days = read_table(spark, source, "sale_headers").select("sale_id", F.to_date("sale_date").alias(SALE_DAY))
            df = df.join(days, "sale_id", "left").select(*S.SALE_ITEMS.fieldNames(), SALE_DAY)
            partition_by = [SALE_DAY]
        if layout and name in LAYOUT:
            df = df.repartitionByRange(*LAYOUT[name]).sortWithinPartitions(*LAYOUT[name])
        write_table(df, target, name, partition_by=partition_by)
        written = spark.read.parquet(table_path(target, name)).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        counts = written if counts is None else counts.unionByName(written)
    return counts


VERSION = "version bigint, folder string"


def publish_together(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as the next version under ``root``: readers see all of them or none.

    The tables go to a folder of their own. Only when all are written, one row in the list of versions puts that
    folder in force, so a failure on the way leaves the version before in force. Returns the folder.
    """
    folder = f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"
    for name, df in tables.items():
        write_table(df, folder, name)
    version = (_newest_version(spark, root) or (0, None))[0] + 1
    spark.createDataFrame([(version, folder)], VERSION).coalesce(1).write.mode("append").parquet(table_path(root, "published"))
    return folder


def _newest_version(spark: SparkSession, root: str):
    if not table_exists(spark, root, "published"):
        return None
    return spark.read.schema(VERSION).parquet(table_path(root, "published")).orderBy(F.desc("version"), "folder").first()


def published_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the version in force under ``root``, or None."""
    newest = _newest_version(spark, root)
    return newest and newest[1]


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        spark.read.parquet(table_path(root, name)).schema
        return True
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def create_missing_tables(spark: SparkSession, root: str, names: Iterable[str] = tuple(S.SHOP_TABLES)) -> list[str]:
    """Create each of the shop tables in ``names`` that is absent under ``root`` empty, with its declared schema.

    Existing tables are left untouched. Returns the names created.
    """
    created = []
    for name in names:
        if not table_exists(spark, root, name):
            spark.createDataFrame([], S.SHOP_TABLES[name]).write.mode("ignore").parquet(table_path(root, name))
            created.append(name)
    return created


def seed_rows(staff: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seed rows to append: the admin if no username is 'admin' (ignoring
    case), and the sample products only when the catalogue is empty.

    Both guards are one-row aggregates crossed onto the seed rows, so nothing
    is collected; ids continue after the table's largest id.
    """
    spark = staff.sparkSession
    admin = spark.createDataFrame([SEED_ADMIN], "username string, name string, role string")
    guard = staff.agg(
        F.count_if(F.lower("username") == "admin").alias("_admins"),
        F.coalesce(F.max("user_id"), F.lit(0)).alias("_base"),
    )
    new_staff = admin.crossJoin(guard).where(F.col("_admins") == 0).select(
        (F.col("_base") + 1).cast("bigint").alias("user_id"), "username", "name", "role"
    )
    products = spark.createDataFrame(
        [(i + 1, n, d, p, q) for i, (n, d, p, q) in enumerate(SEED_PRODUCTS)],
        "pos int, name string, description string, price string, quantity int",
    )
    stock = inventory.agg(F.count(F.lit(1)).alias("_rows"), F.coalesce(F.max("product_id"), F.lit(0)).alias("_base"))
    new_products = products.crossJoin(stock).where(F.col("_rows") == 0).select(
        (F.col("_base") + F.col("pos")).cast("bigint").alias("product_id"),
        "name",
        "description",
        F.col("price").cast(S.MONEY).alias("price"),
        "quantity",
    )
    return new_staff, new_products


def init_shop_tables(spark: SparkSession, root: str, names: Iterable[str] = tuple(S.SHOP_TABLES)) -> DataFrame:
    """Create those of ``names`` missing under ``root``, then append the seed rows.

    Running it again adds nothing. Returns ``table_name, id, name`` per row
    added (read from the rows just appended).
    """
    create_missing_tables(spark, root, names)
    staff = read_table(spark, root, "staff")
    inventory = read_table(spark, root, "inventory")
    new_staff, new_products = seed_rows(staff, inventory)
    # Materialise the decisions before appending: the guards read the tables being appended to.
    new_staff = spark.createDataFrame(new_staff.collect(), S.STAFF)
    new_products = spark.createDataFrame(new_products.collect(), S.INVENTORY)
    if not new_staff.isEmpty():
        new_staff.write.mode("append").parquet(table_path(root, "staff"))
    if not new_products.isEmpty():
        new_products.write.mode("append").parquet(table_path(root, "inventory"))
    added = new_staff.select(F.lit("staff").alias("table_name"), F.col("user_id").alias("id"), "name").unionByName(
        new_products.select(F.lit("inventory").alias("table_name"), F.col("product_id").alias("id"), "name")
    )
    return added
