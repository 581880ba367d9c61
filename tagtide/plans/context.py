"""What a job needs besides its arguments: the input tables and the store."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.staff import StaffRules
from tagtide.functions.text import TermRules
from tagtide.sources import tables as t
from tagtide.sources.store import Store


class JobContext:
    """Input tables of a data folder and the output store derived from it."""

    def __init__(self, spark: SparkSession, root: str, store: Store | None = None):
        self.spark = spark
        self.root = root
        self.store = store or Store.for_source(spark, root)

    def table(self, name: str) -> DataFrame:
        return t.read_table(self.spark, self.root, name)

    @property
    def questions(self) -> DataFrame:
        return self.table(t.QUESTION_SNAPS)

    @property
    def answers(self) -> DataFrame:
        return self.table(t.ANSWER_SNAPS)

    @property
    def question_pages(self) -> DataFrame:
        return self.table(t.QUESTION_PAGES)

    @property
    def answer_pages(self) -> DataFrame:
        return self.table(t.ANSWER_PAGES)

    @property
    def user_tag_stats(self) -> DataFrame:
        return self.table(t.USER_TAG_STATS)

    @cached_property
    def staff_rules(self) -> StaffRules:
        return StaffRules.from_table(self.table(t.STAFF_RULES))

    @cached_property
    def term_rules(self) -> TermRules:
        return TermRules.from_table(self.table(t.TERM_RULES))
