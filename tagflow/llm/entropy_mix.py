"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often it is taken on average. Of all rates
that bring each source to its target number of tokens, entropy balancing picks
those closest to taking every document once, measured by relative entropy over
documents. They are exponentials of a document's size times a tilt of its
source (and never above the most copies allowed); the tilts solve the convex
dual. Each Newton step sums gradient and curvature over the documents in Spark.

Rates are rounded into whole copies in order of size, which leaves a source at
most about one document away from its target. Copies of a few documents of
each size are then changed so that it comes as near as these allow.

A null or blank text has size 0 and is never taken; a null source is a source
of its own, last in order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagflow.llm import tables
from tagflow.llm.arrays import SPACE_CLASS, SPACES

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Newton steps at most, and the share of its target that a source's expected tokens may be off before that.
NEWTON_STEPS, TOLERANCE = 60, 1e-7
#: Tilts are searched up to this size, per mean document.
MOST_TILT = 1e4
#: Documents per source and power of two in size whose copies may be changed at the end.
ADJUSTED = 6
#: Finest steps in which those changes are told apart.
STEPS = 1 << 20


def word_count(text: Column) -> Column:
    """Number of words, without building an array of them."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(F.length(trimmed) == 0, 0).otherwise(F.regexp_count(trimmed, F.lit(SPACE_CLASS + "+")) + 1).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): weighted shares of the total, none above ``most`` times its source.

    ``sizes`` has one row per source. What a source cannot take is shared
    again by weight. The final level is found in one pass: sources are full
    in the order of capacity per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    level = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    above = level.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    table = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
             .withColumn("room", F.lit(float(most)) * F.col("source_size"))
             .withColumn("total", F.sum("source_size").over(every).cast("double"))
             .withColumn("all_weight", F.sum("weight").over(every))
             .withColumn("full", F.coalesce(F.sum("room").over(above), F.lit(0.0)))
             .withColumn("used", F.coalesce(F.sum("weight").over(above), F.lit(0.0)))
             .withColumn("rate", (F.col("total") - F.col("full")) / (F.col("all_weight") - F.col("used")))
             .withColumn("fits", F.when(F.col("room") >= F.col("rate") * F.col("weight"),
                                        F.struct(F.row_number().over(level).alias("at"), "rate")))
             .withColumn("level", F.min("fits").over(every)["rate"]))
    goal = F.least(F.col("room"), F.coalesce(F.col("level") * F.col("weight"), F.col("room")))
    return table.select("source", "source_size", goal.alias("target"))


def tilts(stages: tables.Stages, sizes: DataFrame, goals: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(key, tilt) for sources with ``goals`` (key, mean, target) and ``sizes`` (key, size, n): how many documents have each size.

    Newton steps on the slope of the dual, kept within the bounds that earlier
    steps have shown; a step that would leave them halves the interval.
    """
    now = goals.select("key", "mean", "target", F.lit(0.0).alias("tilt"), F.lit(-MOST_TILT).alias("low"), F.lit(MOST_TILT).alias("high"))
    for _ in range(NEWTON_STEPS):
        x = F.col("size") / F.col("mean")
        rate = F.exp(F.col("tilt") * x)
        sums = sizes.join(now, "key").groupBy(*now.columns).agg(
            (F.sum(F.col("n") * F.col("size") * F.least(F.lit(float(most)), rate)) - F.col("target")).alias("excess"),
            F.sum(F.when(rate < most, F.col("n") * F.col("size") * x * rate).otherwise(0.0)).alias("curve"))
        low = F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("excess") > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide("excess", "curve")
        off = F.abs(F.col("excess")) / F.col("target")
        moved = F.when(off <= TOLERANCE, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        now = stages.keep(sums.select("key", "mean", "target", moved.alias("tilt"), low.alias("low"), high.alias("high"), off.alias("off")), "tilts")
        if (now.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            break
        now = now.drop("off")
    return now.select("key", "tilt")


def rounded(docs: DataFrame) -> DataFrame:
    """``docs`` (row, key, size, rate) with ``copies``: whole numbers that follow the running sum of rates by size.

    Documents of one size have one rate. Sums go over sizes first, then over
    parts of a size, then over the documents of a part, so no task orders a
    whole source.
    """
    docs = docs.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(256)))
    parts = docs.groupBy("key", "size", "rate", "part").agg(F.count("*").alias("n"))
    totals = parts.groupBy("key", "size", "rate").agg(F.sum("n").alias("n"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(F.col("n") * F.col("rate")).over(earlier(Window.partitionBy("key").orderBy("size"))), F.lit(0.0))
    number = F.coalesce(F.sum("n").over(earlier(Window.partitionBy("key", "size").orderBy("part"))), F.lit(0))
    before = parts.select("key", "size", "part", number.alias("number")).join(totals.select("key", "size", total.alias("before")), ["key", "size"])
    place = F.col("number") + F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("row"))
    upto = lambda n: F.floor(F.col("before") + n * F.col("rate") + 0.5)
    return (docs.join(before, ["key", "size", "part"]).withColumn("place", place)
            .withColumn("copies", (upto(F.col("place")) - upto(F.col("place") - 1)).cast("long")).drop("part", "number", "before", "place"))


def changed_copies(sizes: np.ndarray, copies: np.ndarray, missing: float, most: int = MOST_COPIES) -> np.ndarray:
    """New numbers of copies, 0 to ``most``, that add as nearly ``missing`` words as can be.

    All sums that the first documents can give are kept as the bits of one
    number, in steps of a word unless that makes too many.
    """
    reach = int(abs(missing) + 2 * sizes.max()) + 1
    unit = 1 + reach // STEPS
    middle = reach // unit
    mask, sums = (1 << (2 * middle + 1)) - 1, [1 << middle]
    moves = [[(c - own) * size // unit for c in range(most + 1)] for size, own in zip(sizes.tolist(), copies.tolist())]
    for options in moves:
        had = sums[-1]
        sums.append(0)
        for d in options:
            sums[-1] |= (had << d if d >= 0 else had >> -d) & mask
    goal = middle + round(missing / unit)
    at = next(at for away in range(2 * middle + 2) for at in (goal - away, goal + away) if at >= 0 and sums[-1] >> at & 1)
    out = copies.copy()
    for i in range(len(moves) - 1, -1, -1):
        # Documents keep their copies where that leads to the same sum.
        order = sorted(range(most + 1), key=lambda c: abs(c - copies[i]))
        out[i] = next(c for c in order if 0 <= at - moves[i][c] <= 2 * middle and sums[i] >> (at - moves[i][c]) & 1)
        at -= moves[i][out[i]]
    return out


def adjusted(placed: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(row, new_copies) of the few documents whose copies change so that each source comes close to its target."""
    missing = placed.groupBy("key", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).select(
        "key", (F.col("target") - F.col("taken")).alias("missing"))
    turn = F.row_number().over(Window.partitionBy("key", F.floor(F.log2("size"))).orderBy(F.xxhash64("row"), "row"))
    some = placed.select("key", "row", "size", "copies", turn.alias("turn")).where(F.col("turn") <= ADJUSTED).join(missing, "key")

    def change(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "row"], ascending=False)
        new = changed_copies(group["size"].to_numpy(), group["copies"].to_numpy(), group["missing"].iloc[0], most)
        return pd.DataFrame({"row": group["row"], "new_copies": new})[new != group["copies"].to_numpy()]

    return some.groupBy("key").applyInPandas(change, "row long, new_copies long")


def mix(stages: tables.Stages, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(doc_id, source, tie, size, source_size, target, copies) for documents of (doc_id, source, text)."""
    sized = stages.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie"),
                                    F.monotonically_increasing_id().alias("row")), "sizes")
    counts = stages.keep(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "counts")
    words = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    goals = stages.keep(targets(words, weights, most).withColumn("key", F.monotonically_increasing_id()), "targets")
    named = goals.withColumnRenamed("source", "g_source")
    keyed = lambda table: table.join(named, F.col("source").eqNullSafe(F.col("g_source"))).drop("g_source")

    sizes = stages.keep(keyed(counts.where("size > 0")).select("key", "size", "n"), "sizes-by-source")
    means = sizes.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    found = tilts(stages, sizes, goals.join(means, "key").where("target > 0"), most).join(means, "key")
    rates = found.withColumnRenamed("mean", "_mean")
    rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size") / F.col("_mean")))
    placed = stages.keep(rounded(keyed(sized.where("size > 0")).join(rates, "key").withColumn("rate", rate).drop("tilt", "_mean")), "places")
    taken = placed.join(stages.keep(adjusted(placed, most), "changes"), "row", "left").withColumn("copies", F.coalesce("new_copies", "copies"))
    columns = ["doc_id", "source", "tie", "size", "source_size", "target", "copies"]
    return taken.select(columns).union(keyed(sized.where("size = 0")).withColumn("copies", F.lit(0).cast("long")).select(columns))


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    stages = tables.Stages(spark, "mix")
    out = mix(stages, tables.documents(spark, data_dir).select("doc_id", "source", "text"))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
