"""Named tables of a data folder.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Reads are lazy, so filters and column selections applied afterwards reach the
Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUESTION_SNAPS = "question_snaps"
ANSWER_SNAPS = "answer_snaps"
QUESTION_PAGES = "question_pages"
ANSWER_PAGES = "answer_pages"
USER_TAG_STATS = "user_tag_stats"
STAFF_RULES = "staff_rules"
TERM_RULES = "term_rules"

QUESTION_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("queried_tag", T.StringType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("view_count", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("answer_count", T.LongType()),
    T.StructField("is_answered", T.BooleanType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("last_edit_date", T.TimestampType()),
    T.StructField("last_activity_date", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ANSWER_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("queried_tag", T.StringType()),
    T.StructField("answer_id", T.LongType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("owner_display_name", T.StringType()),
    T.StructField("owner_user_type", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("is_accepted", T.BooleanType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("queried_tag", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

USER_TAG_STATS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("tag_name", T.StringType()),
    T.StructField("answer_count", T.LongType()),
    T.StructField("answer_score", T.LongType()),
    T.StructField("question_count", T.LongType()),
    T.StructField("question_score", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Lazily read table ``name`` of the data folder ``root``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to ``schema``'s types and order, adding absent columns as NULL.

    Appending to a table matches columns by name, and a missing column would be
    rejected; conforming first makes every writer produce the table's layout.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_snapshot(spark: SparkSession, path: str, as_of=None, days_back: int = 0,
                  columns: list[str] | None = None) -> DataFrame:
    """Read a snapshot table, optionally one day (``as_of - days_back``) and
    some columns.  On a table partitioned by snapshot_date the day filter
    prunes partitions; on a flat file it is pushed into the Parquet scan."""
    from pyspark.sql import functions as F

    from tagtide.functions.time import date_lit

    df = spark.read.parquet(path)
    if as_of is not None:
        df = df.where(F.col("snapshot_date") == F.date_sub(date_lit(as_of), days_back))
    return df.select(*columns) if columns else df


def union_batches(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; missing columns become null, repeats stay."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift nested struct fields to top-level columns, recursively
    (``owner.user_id`` becomes ``owner_user_id``); arrays stay whole."""
    from pyspark.sql import functions as F

    def walk(schema: T.StructType, prefix: list[str]):
        for field in schema.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, T.StructType):
                yield from walk(field.dataType, path)
            else:
                yield F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path))

    return df.select(*walk(df.schema, []))


def stamp_snapshot(df: DataFrame, tag: str | None, as_of) -> DataFrame:
    """Add the queried tag (when given) and the snapshot date of a run."""
    from pyspark.sql import functions as F

    from tagtide.functions.time import date_lit

    out = df.withColumn("snapshot_date", date_lit(as_of))
    return out.withColumn("queried_tag", F.lit(tag)) if tag is not None else out
