"""A uniform random shuffle of a table into shards of exact size.

How many rows each partition sends to each shard is drawn first: the matrix
of these numbers has the partitions' row counts as row sums and the shards'
sizes as column sums, and follows the (multivariate hypergeometric) law that
it would have under a uniform shuffle. Each partition then permutes its own
rows and deals them out by its row of the matrix, the rows are exchanged, and
every shard is permuted once more. All orders of the table are equally
likely, shard sizes differ by at most one row, and nothing is sorted as a
whole: the only exchange is the one that moves the rows to their shards.

The matrix grows with the number of partitions, so it is never held in one
place. The driver deals rows to groups of partitions, about as many as the
square root of their number; each task draws the rest for the group it is in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import tables
from tagflow.operators.series import number_rows

SHARDS = 16
SEED = 42
#: Rows of a shard that are put in order at once.
ORDERED_ROWS = 8_192
#: Bits of ``monotonically_increasing_id`` that count the rows of a partition.
_POSITION_BITS = 33
#: Standard deviations from the mean beyond which a count is never drawn (its chance is below 1e-30).
_REACH = 12


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken from ``good`` + ``bad`` without replacement, are good; for counts of any size."""
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    share = good / (good + bad)
    reach = _REACH * (math.sqrt(drawn * share * (1 - share)) + 1)
    k = np.arange(max(low, int(drawn * share - reach)), min(high, int(drawn * share + reach)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log(k[1:] * (bad - drawn + k[1:]))
    weights = np.r_[0.0, np.cumsum(steps)]
    sums = np.cumsum(np.exp(weights - weights.max()))
    return int(k[min(np.searchsorted(sums, rng.random() * sums[-1], side="right"), len(k) - 1)])


def deal_counts(rng: np.random.Generator, free: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows go to each shard if the shards have ``free`` places left."""
    out = np.zeros(len(free), dtype=np.int64)
    left = int(free.sum())
    for shard, places in enumerate(free.tolist()):
        left -= places
        out[shard] = hypergeometric(rng, places, left, rows)
        rows -= int(out[shard])
    return out


def deal_all(rng: np.random.Generator, free: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """One row of the communication matrix per entry of ``counts``, which share out the places ``free``."""
    for rows in counts.tolist():
        dealt = deal_counts(rng, free, rows)
        free = free - dealt
        yield dealt


class Deal:
    """The communication matrix, drawn where it is needed, and the partitions' own permutations."""

    def __init__(self, counts: np.ndarray, shards: int, seed: int):
        self.counts, self.seed = counts, seed
        self.group_size = max(1, math.isqrt(len(counts)))
        rows = int(counts.sum())
        sizes = np.full(shards, rows // shards, dtype=np.int64)
        sizes[:rows % shards] += 1
        groups = np.add.reduceat(counts, np.arange(0, len(counts), self.group_size)) if len(counts) else counts
        self.groups = list(deal_all(np.random.default_rng([seed, 0]), sizes, groups))

    def matrix_row(self, partition: int) -> np.ndarray:
        """Rows that a partition sends to each shard."""
        group, at = divmod(partition, self.group_size)
        counts = self.counts[group * self.group_size:][:at + 1]
        *_, last = deal_all(np.random.default_rng([self.seed, 1, group]), self.groups[group], counts)
        return last

    def shards_of(self, partition: int) -> np.ndarray:
        """The shard of each row of a partition."""
        row = self.matrix_row(partition)
        return np.random.default_rng([self.seed, 2, partition]).permutation(np.repeat(np.arange(len(row), dtype=np.int32), row))


def shuffled(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, stages: tables.Stages | None = None) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Every row counts, repeated and all-null ones too; columns named ``shard``
    or ``slot`` are replaced. An empty table stays empty. The same seed gives
    the same shuffle as long as the table is split into the same partitions.
    Write the result partitioned by ``shard`` to get one folder per shard.
    """
    stages = stages or tables.Stages(docs.sparkSession, "shards")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = stages.keep(docs.select(whole, F.monotonically_increasing_id().alias("row")), "rows")
    partition = F.shiftright("row", _POSITION_BITS)
    # One number per partition of the job: far less than Spark's own driver keeps for each task.
    found = rows.groupBy(partition.cast("int").alias("p")).count().toPandas()
    counts = np.zeros(int(found["p"].max()) + 1 if len(found) else 0, dtype=np.int64)
    counts[found["p"]] = found["count"]
    deal = docs.sparkSession.sparkContext.broadcast(Deal(counts, shards, seed))

    @F.pandas_udf("int")
    def shard_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, of = None, None
        for batch in batches:
            ids = batch.to_numpy()
            out = np.empty(len(ids), dtype=np.int32)
            owner = ids >> _POSITION_BITS
            for p in np.unique(owner).tolist():
                if p != known:
                    known, of = p, deal.value.shards_of(p)
                mine = owner == p
                out[mine] = of[ids[mine] & ((1 << _POSITION_BITS) - 1)]
            yield pd.Series(out)

    buckets = max(1, math.ceil(int(counts.sum()) / shards / ORDERED_ROWS))
    dealt = rows.withColumn("to", shard_of("row")).withColumn("chance", F.xxhash64(F.lit(seed), F.col("row")))
    bucket = F.floor((F.col("chance") / F.lit(2.0 ** 64) + 0.5) * buckets)
    placed = number_rows(dealt, ["to"], bucket, ["chance", "row"], out="at")
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*own, F.col("to").alias("shard"), F.col("at").alias("slot"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of the text that arrived there."""
    text = F.coalesce("text", F.lit(""))
    return shuffled(tables.documents(spark, data_dir)).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
