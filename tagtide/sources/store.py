"""Output tables, such as metric tables.

Tables are Parquet folders partitioned by a date.  They are written in two ways:

* ``replace_partitions``: dynamic partition overwrite.  Only the partitions
  present in the written rows are replaced, so re-running a day replaces that
  day instead of doubling it, and other days are never touched.
* ``append_rows``: plain append for logs where repeats are wanted.

Current-state tables have their own module, ``current``.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Store:
    """A folder of output tables.

    ``root`` is any Hadoop-compatible path.  ``for_source`` derives a folder per
    input data folder inside the session's warehouse so that outputs computed
    from different inputs never mix.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str) -> "Store":
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        name = re.sub(r"[^A-Za-z0-9_.-]+", "_", source_root.rstrip("/").split("/")[-1]) or "data"
        digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:10]
        return cls(f"{warehouse}/tagtide/{name}-{digest}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds table data: a data file or partition folder
    (names starting with "_" or "." are commit markers and staging folders).
    Dynamic partition overwrite leaves no ``_SUCCESS`` marker at the root, so
    the marker cannot be relied on."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, in declared column order,
    without the marker rows of emptied partitions."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in schema.fieldNames()), F.lit(0))
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames()).where(filled > 1)


def create_table(spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str]) -> bool:
    """Create the table at ``path`` from ``df``, or return False where another job
    did so meanwhile.  The rows are written to a staging folder of their own, which
    takes the table's name in one step once it is complete."""
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    _balanced(df, partition_cols).write.partitionBy(*partition_cols).parquet(staging)
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, target = hadoop.Path(staging), hadoop.Path(path)
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    try:
        context.rename(source, target, options)
        return True
    except Py4JJavaError:
        if not table_exists(spark, path):
            raise
        context.delete(source, True)
        return False


def _balanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of a partition together, so that it gets few files; adaptive execution
    splits a partition that is too large for one task."""
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` so that exactly the partitions it contains are replaced."""
    (_balanced(df, partition_cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def fingerprints(df: DataFrame, partition_cols: list[str], ignore_cols=()) -> DataFrame:
    """Row count and an order-free sum of row hashes per partition."""
    cols = [c for c in df.columns if c not in set(partition_cols) | set(ignore_cols)]
    return df.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).alias("_hash"))


def partition_exists(spark: SparkSession, path: str, col: str, value) -> bool:
    """Whether the folder of partition ``col=value`` exists (dates and plain
    strings only; Spark escapes other characters in folder names)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(f"{path}/{col}={value}")
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def write_partitions(spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str],
                     ignore_cols=(), known_values=None, whole: bool = False) -> None:
    """Replace the partitions of ``df`` whose content differs from what is
    stored; partitions whose rows are already there (ignoring ``ignore_cols``,
    such as a load time) are left untouched.  Re-running a job therefore
    rewrites nothing, and results read from the table earlier stay readable.

    One job compares per-partition fingerprints (row count and a sum of row
    hashes) and returns the keys of the partitions that changed, a list
    bounded by the partitions written; a second job writes only those.  When
    the caller knows the values of a single partition column it writes
    (``known_values``) and none of them is stored yet, the write goes ahead
    without the comparison.  A known value that is stored but has no new rows is
    emptied: its partition is replaced by one row with nulls, which ``read_stored``
    leaves out.  With ``whole``, ``df`` is all the table should hold, and every
    stored partition without new rows is emptied."""
    if not table_exists(spark, path):
        replace_partitions(df, path, partition_cols)
        return
    if known_values is not None and len(partition_cols) == 1 and not any(
            partition_exists(spark, path, partition_cols[0], v) for v in known_values):
        replace_partitions(df, path, partition_cols)
        return
    if known_values is not None and len(partition_cols) == 1:
        col = partition_cols[0]
        covered = spark.createDataFrame([(v,) for v in known_values], df.select(col).schema)
        emptied = covered.join(df.select(col).distinct(), col, "left_anti")
        df = df.unionByName(emptied, allowMissingColumns=True)
    if whole:
        held = spark.read.schema(df.schema).parquet(path).select(*partition_cols).distinct()
        emptied = held.join(df.select(*partition_cols).distinct(), partition_cols, "left_anti")
        df = df.unionByName(emptied, allowMissingColumns=True)
    df = df.persist()
    new_fp = fingerprints(df, partition_cols, ignore_cols)
    stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    old_fp = fingerprints(stored.join(new_fp.select(*partition_cols), partition_cols, "left_semi"),
                           partition_cols, ignore_cols).withColumnRenamed("_rows", "_old_rows") \
        .withColumnRenamed("_hash", "_old_hash")
    changed = (new_fp.join(old_fp, partition_cols, "left")
                     .where(F.col("_old_rows").isNull() | (F.col("_old_rows") != F.col("_rows"))
                            | (F.col("_old_hash") != F.col("_hash")))
                     .select(*partition_cols).collect())
    if changed:
        keys = spark.createDataFrame(changed, df.select(*partition_cols).schema)
        replace_partitions(df.join(F.broadcast(keys), partition_cols, "left_semi").select(*df.columns),
                           path, partition_cols)
    df.unpersist()


def append_rows(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def append_snapshot(df: DataFrame, path: str, date_col: str = "snapshot_date",
                    replace_date: bool = False) -> None:
    """Add a run's rows to a table partitioned by ``date_col``, creating it on
    first use.  With ``replace_date`` the run's dates are replaced instead of
    appended to, so writing the same run twice leaves one copy."""
    if replace_date:
        replace_partitions(df, path, [date_col])
    else:
        append_rows(df, path, [date_col])
