"""Seeded, exact-size sampling and splitting of keyed rows.

Random choices order rows by ``md5(seed:key)``, which depends only on the
seed and the key, never on partitioning, input order or cluster size.
Positions in that order are assigned in two levels (``number_rows``): a
leading slice of the hash picks a bucket, buckets are counted, and rows are
ranked only inside their bucket, so even a class holding a third of all
rows is ranked by many tasks. Sizes are therefore exact, unlike
``sample``/``sampleBy``, which are only approximately sized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.expressions import hash_bucket, seeded_hash
from tagflow.operators.series import number_rows

DEFAULT_SEED = 42


def hash_rank(df: DataFrame, keys: Sequence[str], by: Sequence[str], seed: int = DEFAULT_SEED, out: str = "_rank",
              count: str | None = None) -> DataFrame:
    """Add ``out``: 0-based position within ``by`` when ordered by ``md5(seed:keys)``.

    ``count`` optionally adds the row count of each ``by`` group.
    """
    h = seeded_hash(seed, *keys)
    d = df.withColumn("_h", h)
    return number_rows(d, list(by), hash_bucket(F.col("_h")), ["_h", *keys], out=out, total=count).drop("_h")


def group_holdout(groups: DataFrame, group: str, test_size: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per distinct group with ``split``: 'test' for ``ceil(test_size · groups)`` of them."""
    g = groups.select(group).distinct()
    r = hash_rank(g, [group], [], seed, count="_g")
    test = F.col("_rank") < F.ceil(F.col("_g") * F.lit(test_size))
    return r.select(group, F.when(test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def group_folds(groups: DataFrame, group: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct groups shuffled into ``k`` near-equal folds; earlier folds take the remainder."""
    g = groups.select(group).distinct()
    r = hash_rank(g, [group], [], seed, count="_g")
    q = F.floor(F.col("_g") / F.lit(k))
    rem = F.col("_g") - q * F.lit(k)
    big = rem * (q + 1)
    fold = F.when(F.col("_rank") < big, F.floor(F.col("_rank") / (q + 1))).otherwise(
        rem + F.floor((F.col("_rank") - big) / F.greatest(q, F.lit(1)))
    )
    return r.select(group, fold.cast("long").alias("fold"))


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))


def stratified_quota(sizes: DataFrame, label: str, test_size: float) -> DataFrame:
    """Per class, its share of ``ceil(test_size · rows)`` by largest remainder (ties by label)."""
    # One row per class: the totals and ranking below run over a tiny table.
    every = Window.partitionBy()
    total = F.sum("_n_c").over(every)
    exact = F.ceil(total * F.lit(test_size)) * F.col("_n_c") / total
    s = sizes.withColumn("_exact", exact).withColumn("_floor", F.floor("_exact").cast("long"))
    s = s.withColumn("_left", (F.ceil(total * F.lit(test_size)) - F.sum("_floor").over(every)).cast("long"))
    order = Window.orderBy(F.desc(F.col("_exact") - F.col("_floor")), label)
    s = s.withColumn("_pos", F.row_number().over(order) - 1)
    return s.select(label, (F.col("_floor") + F.when(F.col("_pos") < F.col("_left"), 1).otherwise(0)).cast("long").alias("_quota"))


def stratified_split(df: DataFrame, keys: Sequence[str], label: str, test_size: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: each class sends its quota of rows, chosen by seeded hash, to 'test'."""
    quota = stratified_quota(class_sizes(df, label), label, test_size)
    r = hash_rank(df, keys, [label], seed)
    j = r.join(F.broadcast(quota), label)
    return j.withColumn("split", F.when(F.col("_rank") < F.col("_quota"), "test").otherwise("train")).drop("_rank", "_quota")


def undersample(df: DataFrame, keys: Sequence[str], label: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``m`` rows of every class (``m`` the smallest class size), without replacement."""
    # One row per class: the minimum over that tiny table needs no partitioning.
    sizes = class_sizes(df, label).select(label, F.min("_n_c").over(Window.partitionBy()).alias("_m"))
    r = hash_rank(df, keys, [label], seed)
    return r.join(F.broadcast(sizes), label).filter(F.col("_rank") < F.col("_m")).drop("_rank", "_m")


def oversample(df: DataFrame, keys: Sequence[str], label: str, seed: int = DEFAULT_SEED, chunk: int = 1 << 16) -> DataFrame:
    """Every class redrawn with replacement to exactly ``M`` draws (``M`` the largest class size).

    Draw ``d`` of class ``c`` takes the row at position ``md5(seed:c:d) mod n_c``
    of the class (positions from ``hash_rank``), found by an equi-join. Draw ids
    are generated as (class, chunk) rows first and exploded per chunk, so the
    draws of a large class are produced by many tasks.
    """
    # One row per class: the maximum over that tiny table needs no partitioning.
    s = class_sizes(df, label).withColumn("_M", F.max("_n_c").over(Window.partitionBy()))
    chunks = s.select(label, "_n_c", "_M", F.explode(F.sequence(F.lit(0), F.floor((F.col("_M") - 1) / F.lit(chunk)).cast("long"))).alias("_chunk"))
    lo = F.col("_chunk") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk), F.col("_M")) - 1
    draws = chunks.repartition(label, "_chunk").select(label, "_n_c", F.explode(F.sequence(lo, hi)).alias("draw_id"))
    pick = F.pmod(F.conv(F.substring(seeded_hash(seed, label, "draw_id"), 1, 15), 16, 10).cast("long"), F.col("_n_c"))
    draws = draws.withColumn("_rank", pick).drop("_n_c")
    r = hash_rank(df, keys, [label], seed)
    return draws.join(r, [label, "_rank"]).drop("_rank")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: row count and the balanced weight ``rows / (classes · class rows)``."""
    sizes = class_sizes(df, label)
    # One row per class.
    every = Window.partitionBy()
    w = F.sum("_n_c").over(every) / (F.count(F.lit(1)).over(every) * F.col("_n_c"))
    return sizes.select(label, F.col("_n_c").cast("long").alias("n_rows"), w.cast("double").alias("weight"))


def tail_fraction(df: DataFrame, key: str, position: str, fraction: float, out: str = "validation",
                  bucket_size: int = 1 << 16) -> DataFrame:
    """Mark the last ``floor(fraction · rows)`` rows ordered by ``key``, then ``position``.

    Rows are ranked within ``bucket_size`` positions of a key, so a key that
    holds most rows is ranked by many tasks.
    """
    bucket = F.struct(F.col(key).alias("key"), F.floor(F.col(position) / F.lit(bucket_size)).alias("range"))
    r = number_rows(df, [], bucket, [key, position], out="_pos", total="_n")
    cut = F.col("_n") - F.floor(F.col("_n") * F.lit(fraction))
    return r.withColumn(out, F.col("_pos") >= cut).drop("_pos", "_n")
