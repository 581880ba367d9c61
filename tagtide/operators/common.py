"""Row selection helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``.

    Written as ``row_number() = 1`` so the optimizer inserts a partial
    per-partition limit before the shuffle: repeated rows of a key collapse on
    the map side, so a key with many copies never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key group under ``order``, numbered 1..n.

    The partial limit runs before the shuffle, so a hot group sends at most
    ``n`` rows per map partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_load(df: DataFrame, keys: Sequence[str], load_col: str = "loaded_at") -> DataFrame:
    """Rows of the greatest ``load_col`` within each key group.

    The per-group maximum is a small aggregate (one row per group) joined back
    on the keys; adaptive execution broadcasts it once its size is known, so
    even a group holding a large share of the rows is never gathered into a
    single task as a window partition would be.
    """
    latest = df.groupBy(*keys).agg(F.max(load_col).alias("_latest"))
    return (df.join(latest, list(keys), "inner")
              .where(F.col(load_col) == F.col("_latest"))
              .drop("_latest"))


def lower_median_by_group(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000,
                          out: str = "median") -> DataFrame:
    """Exact lower median per group, the ceil(n/2)-th smallest non-null
    ``value``, computed without gathering a whole group into one task.

    A quantile sketch (``percentile_approx``, rank error about n/accuracy)
    gives two values lo <= hi around the middle rank.  One more pass counts
    the values below lo and collects only the values in [lo, hi], a slice of
    about 6n/accuracy values, from which the exact answer is read.  A group
    whose slice misses the rank, which the sketch's bound rules out, falls
    back to an exact in-group percentile.  Groups without values give no row.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    eps = 3.0 / accuracy
    sketch = (vals.groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy)
                       .alias("_b"))
                  .select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")))
    in_slice = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    counted = (vals.join(sketch, keys)
                   .groupBy(*keys, "_n")
                   .agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
                        F.sort_array(F.collect_list(F.when(in_slice, F.col("_v")))).alias("_slice")))
    local = F.ceil(F.col("_n") / 2) - F.col("_below")
    hit = (local >= 1) & (local <= F.size("_slice"))
    picked = counted.select(*keys, F.when(hit, F.element_at("_slice", local.cast("int"))).alias(out),
                            (~hit).alias("_miss"))
    misses = picked.where("_miss").select(*keys)
    exact = (vals.join(misses, keys, "left_semi").groupBy(*keys)
                 .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _v)").alias("_exact")))
    return (picked.join(exact, keys, "left")
                  .select(*keys, F.coalesce(F.col(out), F.col("_exact")).alias(out)))
