"""Current-state tables: one row per key, into which every run's rows are merged.

Rows lie in buckets by a hash of their key.  A merge reads the buckets that the new rows
touch and writes those that change under a name of their own; publishing a version (see
``versions``) then puts them in place of the old ones.  A merge that stops half-way so
leaves the table as it was, and tables read earlier stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.sources.store import Store, replace_partitions
from tagtide.sources.versions import LOAD, Change, VersionedTables, differing, entries

BUCKET, ROWS = "key_bucket", "rows"


def merge_by_key(spark: SparkSession, new_rows: DataFrame, path: str, schema: T.StructType, keys: list[str],
                 combine: Callable[[DataFrame], DataFrame], buckets: int = 64) -> DataFrame:
    """Upsert ``new_rows`` into the table at ``path`` and return the whole table.

    ``combine`` gets stored and new rows together, told apart by ``_is_new``, and returns
    what the table should hold for their keys.  If another merge is published meanwhile,
    this one is done again on top of it, so neither loses rows.  ``buckets`` must stay the
    same for a table.
    """
    tables = VersionedTables(spark, Store(path), BUCKET)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    incoming = new_rows.select(*schema.fieldNames()).withColumn("_is_new", F.lit(True))
    touched = {str(r[0]) for r in incoming.select(bucket).distinct().collect()}
    while True:
        base, load = tables.latest(), uuid.uuid4().hex
        held = tables.read(ROWS, schema, base, touched).withColumn("_is_new", F.lit(False))
        merged = combine(held.unionByName(incoming)).select(*schema.fieldNames()).withColumn(BUCKET, bucket).persist()
        changed = differing(dict.fromkeys(touched) | entries(merged, BUCKET, load, "merge"), base.tables.get(ROWS, {}))
        written = [int(b) for b, entry in changed.items() if entry]
        if written:
            replace_partitions(merged.where(F.col(BUCKET).isin(written)).withColumn(LOAD, F.lit(load)), tables.store.path(ROWS), [BUCKET, LOAD])
        merged.unpersist()
        version = tables.publish_on(base, Change(ROWS, changed, None)) if changed else base
        if version:
            return tables.read(ROWS, schema, version)
