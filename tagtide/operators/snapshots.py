"""Selecting and cleaning snapshot rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.time import date_lit
from tagtide.operators.common import latest_load, pick_one


def select_snapshot(df: DataFrame, as_of, days_back: int = 0) -> DataFrame:
    """Rows of exactly one snapshot day, ``days_back`` days before ``as_of``."""
    return df.where(F.col("snapshot_date") == F.date_sub(date_lit(as_of), days_back))


def filter_tags(df: DataFrame, tags: Iterable[str] | None, col: str = "queried_tag") -> DataFrame:
    """Rows whose tag is one of ``tags`` (exact match); ``None`` keeps all."""
    if tags is None:
        return df
    return df.where(F.col(col).isin(sorted(set(tags))))


def snapshot_slice(df: DataFrame, as_of, days_back: int, tags: Iterable[str] | None,
                   columns: list[str]) -> DataFrame:
    """One day of a snapshot for chosen tags and columns; repeated rows are kept."""
    return filter_tags(select_snapshot(df, as_of, days_back), tags).select(*columns)


def dedupe_question_snaps(df: DataFrame) -> DataFrame:
    """One row per (snapshot_date, queried_tag, question_id) from the latest load
    of each tag-day: greatest view_count, then answer_count, then
    last_activity_date, then title, then body, then score."""
    latest = latest_load(df, ["snapshot_date", "queried_tag"])
    return pick_one(latest, ["snapshot_date", "queried_tag", "question_id"], [
        F.col("view_count").desc_nulls_last(), F.col("answer_count").desc_nulls_last(),
        F.col("last_activity_date").desc_nulls_last(), F.col("title").desc_nulls_last(),
        F.col("body").desc_nulls_last(), F.col("score").desc_nulls_last()]).select(*df.columns)


def dedupe_answer_snaps(df: DataFrame) -> DataFrame:
    """One row per (snapshot_date, queried_tag, answer_id) from the latest load of
    each tag-day: greatest score, then accepted first, then greatest display
    name with nulls last."""
    latest = latest_load(df, ["snapshot_date", "queried_tag"])
    return pick_one(latest, ["snapshot_date", "queried_tag", "answer_id"], [
        F.col("score").desc_nulls_last(), F.col("is_accepted").desc_nulls_last(),
        F.col("owner_display_name").desc_nulls_last()]).select(*df.columns)
