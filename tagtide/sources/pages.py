"""Landed search-API pages: one row per landed file with the raw reply text.

Payloads are parsed with a declared schema (never inferred), so the work is a
narrow projection with no schema-discovery pass.  A page is *good* when it is
valid JSON, is not an error reply and carries an ``items`` array (an empty
array is good).  Bad pages are reported with a reason and never ingested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions.time import epoch_to_timestamp

OWNER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("reputation", T.LongType()),
])

QUESTION_ITEM_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("view_count", T.LongType()),
    T.StructField("answer_count", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("is_answered", T.BooleanType()),
    T.StructField("creation_date", T.LongType()),
    T.StructField("last_activity_date", T.LongType()),
    T.StructField("last_edit_date", T.LongType()),
    T.StructField("owner", OWNER_SCHEMA),
])

ANSWER_ITEM_SCHEMA = T.StructType([
    T.StructField("item_type", T.StringType()),
    T.StructField("answer_id", T.LongType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("is_accepted", T.BooleanType()),
    T.StructField("creation_date", T.LongType()),
    T.StructField("owner", OWNER_SCHEMA),
])

CORRUPT = "_corrupt_record"


def reply_schema(item_schema: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("items", T.ArrayType(item_schema)),
        T.StructField("has_more", T.BooleanType()),
        T.StructField("error_id", T.LongType()),
        T.StructField(CORRUPT, T.StringType()),
    ])


# Every JSON value converts to a string field, so this schema flags only
# text that is not valid JSON.
_VALIDITY_SCHEMA = T.StructType([
    T.StructField("error_id", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_pages(pages: DataFrame, item_schema: T.StructType) -> DataFrame:
    """Add ``reply`` (the parsed payload) and ``reason`` (null for good pages,
    else "unparsable", "error_reply" or "no_items", tested in that order)."""
    reply = F.from_json("payload", reply_schema(item_schema), _JSON_OPTIONS)
    parsed = pages.withColumn("reply", reply)
    typed_ok = F.col("reply").isNotNull() & F.col(f"reply.{CORRUPT}").isNull()
    # A type mismatch also sets the corrupt column; only then is the text
    # re-read with the all-string schema to tell it apart from broken JSON.
    check = F.from_json("payload", _VALIDITY_SCHEMA, _JSON_OPTIONS)
    valid = F.when(typed_ok, F.lit(True)).otherwise(
        F.coalesce(check.isNotNull() & check[CORRUPT].isNull(), F.lit(False)))
    has_error = F.col("reply.error_id").isNotNull() | F.when(
        ~typed_ok, F.from_json("payload", _VALIDITY_SCHEMA, _JSON_OPTIONS)["error_id"].isNotNull())
    reason = (F.when(~valid, F.lit("unparsable"))
               .when(F.coalesce(has_error, F.lit(False)), F.lit("error_reply"))
               .when(F.col("reply.items").isNull(), F.lit("no_items")))
    return parsed.withColumn("reason", reason)


def good_pages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def page_items(parsed: DataFrame, page_cols: list[str]) -> DataFrame:
    """One row per item occurrence of the good pages, with its 1-based position."""
    return good_pages(parsed).select(*page_cols, F.posexplode("reply.items").alias("position", "item")) \
                             .withColumn("position", (F.col("position") + 1).cast("int"))


def page_summaries(parsed: DataFrame) -> DataFrame:
    """One small row per landed page (no payload): the page columns, its
    reason, error id and item count.  Copies of a page collapse here cheaply."""
    error_id = F.coalesce(F.col("reply.error_id"),
                          F.from_json("payload", _VALIDITY_SCHEMA, _JSON_OPTIONS)["error_id"]
                          .try_cast("bigint"))
    return parsed.select("page_id", "queried_tag", "page_no", "fetched_at", "reason",
                         F.when(F.col("reason") == "unparsable", F.lit(None).cast("bigint"))
                          .otherwise(error_id).alias("error_id"),
                         F.when(F.col("reason").isNull(), F.size("reply.items")).alias("n_items"))


def quarantine_pages(parsed: DataFrame, source: str) -> DataFrame:
    """Bad pages with their reason, one row per page id."""
    bad = page_summaries(parsed).where(F.col("reason").isNotNull()).dropDuplicates(["page_id"])
    return bad.select(F.lit(source).alias("source"), "page_id", "queried_tag", "page_no",
                      "fetched_at", "reason", "error_id")


def epoch(col: str) -> Column:
    return epoch_to_timestamp(F.col(col))


def read_pages(spark, path: str, item_schema: T.StructType, tag_col: str = "queried_tag") -> DataFrame:
    """Landed reply files (one JSON reply per line) to one row per item.

    Files are expected under ``.../queried_tag=<tag>/`` folders, since the tag
    a request searched is not part of its reply; the folder value becomes the
    ``queried_tag`` column.  Replies that are not valid JSON, error replies and
    replies without ``items`` give no rows.
    """
    text = spark.read.text(path).withColumnRenamed("value", "payload")
    parsed = parse_pages(text, item_schema)
    keep = [c for c in text.columns if c != "payload"]
    return good_pages(parsed).select(*keep, F.inline("reply.items"))


def filter_item_type(df: DataFrame, kind: str = "answer", col: str = "item_type") -> DataFrame:
    """Items of one kind from a mixed search result."""
    return df.where(F.col(col) == kind)
