"""Committed versions of the dated snapshot tables.

Rows are written to partitions by ``snapshot_date`` and ``load``, a name of their own
for every write, so no write touches rows that somebody reads.  A version is one small
file that lists, for every table and day, the load that counts.  Publishing it is a
single rename, so readers see all days of a write, of several tables if need be, or
none.  A job that finds the next number taken repeats its change on top of the version
that took it: of two jobs that replace one day, the day keeps one whole result.  Loads
of older versions stay until whoever runs the store clears them by age.

The rename must fail where the name exists, as it does on HDFS.  On a local disk only
jobs of one driver process may write at the same time.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.sources.store import Store, fingerprints, replace_partitions

DAY, LOAD = "snapshot_date", "load"
_publishing = threading.Lock()


@dataclass(frozen=True)
class Version:
    """``tables``: by table and day (ISO), the load, its fingerprint and whether it came
    from the history or a run.  ``inputs``: by table, the state of the history's files."""
    number: int = 0
    tables: dict = field(default_factory=dict)
    inputs: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Change:
    """New entries of one table by day; None takes a day away."""
    table: str
    days: dict
    input_state: list | None


def entries(df: DataFrame, part: str, load: str, origin: str, ignore=()) -> dict:
    """What a version notes about every partition of ``df``."""
    return {str(r[part]): {"load": load, "rows": r["_rows"], "hash": str(r["_hash"]), "from": origin}
            for r in fingerprints(df, [part], ignore).collect()}


def differing(found: dict, known: dict) -> dict:
    """The entries whose rows or origin differ from the known ones; None stands for no rows."""
    same = lambda a, b: a and b and {**a, "load": ""} == {**b, "load": ""}
    return {p: entry for p, entry in found.items() if not same(entry, known.get(p)) and (entry or p in known)}


def input_state(df: DataFrame) -> list | None:
    """Number, sizes and times of the files behind ``df`` in one value, read without any
    column; None for rows that come from no file."""
    if not df.inputFiles():
        return None
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return [found[0], str(found[1])]


class VersionedTables:
    """Tables of one store with a common log; ``part`` is the column they are parted by."""

    def __init__(self, spark: SparkSession, store: Store, part: str = DAY):
        self.spark, self.store, self.part, self.log = spark, store, part, store.path("_versions")
        hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
        self._path = hadoop.Path
        self._fs = self._path(self.log).getFileSystem(conf)
        self._context = hadoop.FileContext.getFileContext(self._fs.getUri(), conf)
        self._no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)

    def latest(self) -> Version:
        folder = self._path(self.log)
        if not self._fs.exists(folder):
            return Version()
        numbers = [int(f.getPath().getName()[:-5]) for f in self._fs.listStatus(folder) if f.getPath().getName()[0].isdigit()]
        if not numbers:
            return Version()
        stream = self._fs.open(self._path(f"{self.log}/{max(numbers):012d}.json"))
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return Version(max(numbers), **json.loads(text))

    def publish(self, changes: list[Change]) -> Version:
        """The version with ``changes`` on top of whatever is the latest by then."""
        while True:
            with _publishing:
                base = self.latest()
                new = self._next(base, changes)
                if (new.tables, new.inputs) == (base.tables, base.inputs):
                    return base
                if self._create(new):
                    return new

    def publish_on(self, base: Version, change: Change) -> Version | None:
        """The version with ``change`` on top of ``base``; None if another one followed it."""
        with _publishing:
            new = self._next(base, [change])
            return new if self._create(new) else None

    @staticmethod
    def _next(base: Version, changes: list[Change]) -> Version:
        tables, inputs = {t: dict(days) for t, days in base.tables.items()}, dict(base.inputs)
        for change in changes:
            merged = tables.get(change.table, {}) | change.days
            tables[change.table] = {day: entry for day, entry in merged.items() if entry}
            inputs[change.table] = change.input_state
        return Version(base.number + 1, tables, inputs)

    def _create(self, version: Version) -> bool:
        """Whether the version's number was still free."""
        draft, final = (self._path(f"{self.log}/{name}") for name in (f".{uuid.uuid4().hex}", f"{version.number:012d}.json"))
        out = self._fs.create(draft)
        out.write(bytearray(json.dumps({"tables": version.tables, "inputs": version.inputs}).encode()))
        out.close()
        try:
            self._context.rename(draft, final, self._no_options)
            return True
        except Py4JJavaError:
            if not self._fs.exists(final):
                raise
            self._fs.delete(draft, False)
            return False

    def read(self, table: str, schema: T.StructType, version: Version | None = None, parts: set[str] | None = None) -> DataFrame:
        """The table, or some of its partitions, as of ``version`` (default: the latest);
        later writes don't change it."""
        days = (version or self.latest()).tables.get(table, {})
        days = {day: entry for day, entry in days.items() if parts is None or day in parts}
        if not days:
            return self.spark.createDataFrame([], schema)
        hidden = [] if self.part in schema.names else [T.StructField(self.part, T.IntegerType())]
        whole = self.spark.read.schema(T.StructType([*schema.fields, *hidden, T.StructField(LOAD, T.StringType())])).parquet(self.store.path(table))
        # The condition names partition columns only, so other loads are never opened.
        chosen = F.concat_ws("/", F.col(self.part).cast("string"), LOAD).isin([f"{day}/{entry['load']}" for day, entry in days.items()])
        return whole.where(chosen).select(*schema.fieldNames())

    def prepare(self, table: str, history: DataFrame, run: DataFrame, as_of: dt.date) -> Change:
        """Write what ``history`` (all days but ``as_of``) and the run of ``as_of`` change in
        ``table``, without publishing it.  A day of the history is written if it is new or
        differs from what is stored, and goes if the history no longer has it; the history
        is only read if its files changed.  Days that earlier runs added stay.  A run whose
        rows are stored already, apart from their load time, is not written again."""
        base = self.latest()
        known, load, day = base.tables.get(table, {}), uuid.uuid4().hex, as_of.isoformat()
        run = run.persist()
        days, new = {day: None} | entries(run, DAY, load, "run", ("loaded_at",)), run
        state = input_state(history)
        if state is None or state != base.inputs.get(table):
            older = history.where(F.col(DAY) != F.lit(as_of))
            found = entries(older, DAY, load, "history")
            gone = {d: None for d, entry in known.items() if entry["from"] == "history" and d not in found and d != day}
            days |= found | gone
            new = older.unionByName(run)
        days = differing(days, known)
        changed = [dt.date.fromisoformat(d) for d, entry in days.items() if entry]
        if changed:
            replace_partitions(new.where(F.col(DAY).isin(changed)).withColumn(LOAD, F.lit(load)), self.store.path(table), [DAY, LOAD])
        run.unpersist()
        return Change(table, days, state)
