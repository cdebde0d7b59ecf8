"""Document fingerprints by one-permutation MinHash.

A text's word shingles are hashed once. The leading bits of a hash name a bin
and each bin keeps its smallest hash. Empty bins borrow from a bin that a
second hash points to, again and again until it is a full one (optimal
densification), so short texts compare as well as long ones. Only four bits
of each bin are stored, taken from a hash of its value and number, so that bins
with one donor still agree or differ independently. Two unrelated bins agree
in one of 16 cases, which ``likeness`` takes out again.

A null text counts as empty. Texts without words have the empty fingerprint,
which is like itself and like no other.
"""

from __future__ import annotations

import functools
import hashlib
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import tables
from tagflow.llm.shingles import mix, shingle_hashes

BIN_BITS = 9
STORED_BITS = 4
#: Donors that are drawn for a bin at a time.
PROBES = 64
_BINS = 1 << BIN_BITS
_NUMBERS = mix(np.arange(1, _BINS + 1, dtype=np.uint64))


@functools.cache
def _donors(turn: int) -> np.ndarray:
    """The next PROBES donors of each bin, one row per draw."""
    draws = np.arange(1, PROBES * _BINS + 1, dtype=np.uint64) + np.uint64(turn * PROBES * _BINS)
    return (mix(draws) >> np.uint64(64 - BIN_BITS)).astype(np.int64).reshape(PROBES, _BINS)


def fingerprint(text: str | None) -> bytes:
    """One value of STORED_BITS per bin, two to a byte; equal texts have equal fingerprints."""
    hashes = np.sort(shingle_hashes(text))
    if not len(hashes):
        return b""
    bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    value, full = np.zeros(_BINS, dtype=np.uint64), np.zeros(_BINS, dtype=bool)
    value[bins[first]] = hashes[first]
    full[bins[first]] = True
    if len(first) == 1:
        value[:] = value[bins[0]]
        full[:] = True
    empty = np.flatnonzero(~full)
    for turn in itertools.count():
        if not len(empty):
            break
        donors = _donors(turn)[:, empty]
        hits = full[donors]
        donor = donors[hits.argmax(axis=0), np.arange(len(empty))]
        value[empty] = value[donor]
        empty = empty[~full[donor]]
    bits = (mix(value ^ _NUMBERS) >> np.uint64(64 - STORED_BITS)).astype(np.uint8)
    return (bits[::2] << 4 | bits[1::2]).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common shingles, 0 to 1, corrected for bins that agree by chance."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x = np.frombuffer(a, dtype=np.uint8) ^ np.frombuffer(b, dtype=np.uint8)
    equal = (np.count_nonzero(x & 15 == 0) + np.count_nonzero(x >> 4 == 0)) / _BINS
    chance = 1 / (1 << STORED_BITS)
    return float(max(0.0, (equal - chance) / (1 - chance)))


def beside_next(docs: DataFrame) -> DataFrame:
    """(part, extra, doc_id, text), dealt so that each document stands before the next lower doc_id.

    Ids are cut into ranges, one per part. The first document of a range also
    goes, as an extra row, to the end of the range above it, and the first of
    all to the end of the last range. Null ids come last.
    """
    spark = docs.sparkSession
    lowest = -(1 << 63)
    docs = docs.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(c) for c in docs.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts)}) if parts > 1 else []
    part = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>"), lambda c: c < F.col("key")))
    docs = docs.withColumn("part", part)
    heads = {r["part"]: r["head"] for r in docs.groupBy("part").agg(F.max("key").alias("head")).collect()}
    order = sorted(heads)
    above = {heads[p]: order[(i + 1) % len(order)] for i, p in enumerate(order)}
    extra = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])[F.col("key")] if above else F.lit(None).cast("int")
    places = F.array(F.struct("part", F.lit(0).alias("extra")), F.struct(extra.alias("part"), F.lit(1).alias("extra")))
    return (docs.select("doc_id", "text", "key", F.inline(F.filter(places, lambda p: p["part"].isNotNull())))
            .repartition(parts, "part")
            .sortWithinPartitions("part", "extra", F.desc("key"), F.xxhash64("text")).select("part", "extra", "doc_id", "text"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last third comes from the next document, and compare them."""

    def compare(batches):
        last = None
        for batch in batches:
            out = []
            for part, extra, doc_id, text in batch.itertuples(index=False, name=None):
                text = text or ""
                now = (part, extra, doc_id, text, fingerprint(text))
                if last and last[0] == part and not last[1]:
                    _, _, own_id, own, mark = last
                    third = len(own) // 3
                    edited = own[:len(own) - third] + text[:third]
                    other = fingerprint(edited)
                    out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), mark.hex(), other.hex(),
                                likeness(mark, other), likeness(mark, now[4])))
                last = now
            yield pd.DataFrame(out, columns=columns, dtype=object)

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    columns = [c.split()[0] for c in schema.split(", ")]
    return tables.map_frames(beside_next(tables.documents(spark, data_dir).select("doc_id", "text")), compare, schema)
