"""Near-duplicate texts by a multi-index Hamming join of b-bit MinHash signatures.

1. Texts with the same set of word shingles are one class from the start.
2. Each set gets a signature of 96 MinHash values, 16 bits each. Signatures
   are split into 16 chunks of six. Two signatures that differ in fewer than
   32 places have a chunk with at most one difference (pigeonhole), so each
   chunk is indexed six times, once with each value left out.
3. Sets that meet in an index entry are candidates. A first pass compares
   each set with one member of every entry it is in and joins what matches
   into components. A second pass compares all members of an entry that lie
   in different components, by longer signatures and in blocks of bounded
   size. So a large group of copies does not give all its pairs, yet no link
   between components is left out.
4. Candidates far apart in signature are dropped, the others are confirmed on
   the full shingle sets.

Sets that are 75 % alike miss all entries once in about 200,000 cases. Texts
without words are unlike everything, themselves included.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagflow.llm import tables
from tagflow.llm.components import connected_components
from tagflow.llm.shingles import mix, shingle_set

CHUNKS, PLACES = 16, 6
SIGNATURE = CHUNKS * PLACES
LEAST_PERCENT = 75
#: Differing places beyond which a pair cannot well be 75 % alike: the mean of 24 plus six standard deviations.
MOST_DIFFERENCES = 50

#: Length of the second pass's signatures of 8 bits, and the same bound for them: the mean of 255 plus 4.5 standard deviations.
LONG_SIGNATURE, LONG_MOST_DIFFERENCES = 1024, 317
#: Members of one entry that a task compares at once.
BLOCK_MEMBERS = 1000

_FACTORS = (mix(np.arange(1, LONG_SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
_BLOCK = 1024


def smallest_hashes(shingles: np.ndarray, functions: int) -> np.ndarray:
    """The smallest hash of a set under each of so many hash functions."""
    least = np.full(functions, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        np.minimum(least, (shingles[None, i:i + _BLOCK] * _FACTORS[:functions]).min(axis=1), out=least)
    return mix(least)


def signature(shingles: np.ndarray) -> np.ndarray:
    return (smallest_hashes(shingles, SIGNATURE) & np.uint64(0xFFFF)).astype(np.uint16)


def identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, version, body); the version tells apart rows that share an id."""
    return docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("body"))


def describe(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, version, n_shingles, node, signature); node names the shingle set and is null without words."""

    def rows(batches):
        for batch in batches:
            out = []
            for key, version, words in zip(batch["id"], batch["version"], batch["body"]):
                s = shingle_set(words)
                node = int(mix(np.add.reduce(mix(s), keepdims=True) + np.uint64(len(s)))[0].astype(np.int64)) if len(s) else None
                out.append((key, version, len(s), node, signature(s).tobytes() if len(s) else None))
            yield pd.DataFrame(out, columns=["doc_id", "version", "n_shingles", "node", "signature"], dtype=object)

    return tables.map_frames(
        identified(docs, doc_id, text), rows, "doc_id long, version long, n_shingles long, node long, signature binary")


def index_entries(sets: DataFrame) -> DataFrame:
    """(entry, slot, node): each chunk of the signature with each of its values left out."""

    def rows(batches):
        for batch in batches:
            n = len(batch)
            values = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint16).reshape(n, CHUNKS, PLACES).astype(np.uint64)
            weights = mix(np.arange(1, PLACES + 1, dtype=np.uint64))
            terms = mix((values + np.uint64(1)) * weights)
            slot = mix(np.arange(SIGNATURE, dtype=np.uint64)).reshape(CHUNKS, PLACES)
            entries = mix(terms.sum(axis=2, keepdims=True) - terms + slot)
            yield pd.DataFrame({"entry": entries.reshape(-1).view(np.int64), "slot": np.tile(np.arange(SIGNATURE, dtype=np.int16), n),
                                "node": np.repeat(batch["node"].to_numpy(), SIGNATURE)})

    return sets.select("node", "signature").mapInPandas(rows, "entry long, slot short, node long")


def first_slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first index slot in which signature ``a`` meets each row of ``b``."""
    differs = (b != a).reshape(-1, CHUNKS, PLACES)
    many = differs.sum(axis=2)
    chunk = (many <= 1).argmax(axis=1)
    rows = np.arange(len(b))
    return chunk * PLACES + np.where(many[rows, chunk] == 1, differs[rows, chunk].argmax(axis=1), 0)


def close_pairs(placed: DataFrame, bodies: DataFrame) -> DataFrame:
    """Pairs (a, b) that meet in an entry of ``placed``, lie in different components and have close signatures.

    Large entries are cut into blocks and each pair of blocks is a group of
    its own. A pair that meets in several entries is given by the first.
    """

    def sketch(batches):
        for batch in batches:
            batch["sketch"] = [(smallest_hashes(shingle_set(t), LONG_SIGNATURE) & np.uint64(255)).astype(np.uint8).tobytes() for t in batch["body"]]
            yield batch[["node", "signature", "sketch"]]

    marks = bodies.mapInPandas(sketch, "node long, signature binary, sketch binary")
    blocks = placed.groupBy("entry").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks"))
    dealt = (placed.join(blocks, "entry").join(marks, "node").withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    group = ["entry", "low", "high"]

    def pairs(group_rows: pd.DataFrame):
        node, component, block = (group_rows[c].to_numpy() for c in ("node", "component", "block"))
        marks = np.frombuffer(b"".join(group_rows["sketch"]), dtype=np.uint8).reshape(len(node), LONG_SIGNATURE)
        short = np.frombuffer(b"".join(group_rows["signature"]), dtype=np.uint16).reshape(len(node), SIGNATURE)
        slot, split = group_rows["slot"].iloc[0], group_rows["low"].iloc[0] != group_rows["high"].iloc[0]
        for i in range(len(node) - 1):
            others = component[i + 1:] != component[i]
            if split:
                others &= block[i + 1:] != block[i]
            at = i + 1 + np.flatnonzero(others)
            at = at[(marks[at] != marks[i]).sum(axis=1) <= LONG_MOST_DIFFERENCES]
            if len(at):
                at = at[first_slot(short[i], short[at]) == slot]
                yield from ((max(node[i], other), min(node[i], other)) for other in node[at])

    def compare(batches):
        rest = None
        for batch in itertools.chain(batches, [None]):
            rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            keys = rows[group].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            ends = np.r_[starts[1:], len(rows)]
            whole = len(starts) if batch is None else len(starts) - 1
            found = [p for s, e in zip(starts[:whole], ends) if e - s > 1 for p in pairs(rows.iloc[s:e])]
            rest = None if batch is None else rows.iloc[starts[-1]:]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (dealt.select(*group, "slot", "block", "node", "component", "signature", "sketch")
            .repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, "a long, b long"))


def confirmed(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are close in signature and whose full shingle sets are alike enough."""

    def alike(batches):
        known, of = None, None
        for batch in batches:
            keep = []
            for b, mark_a, mark_b, body_a, body_b in batch[["b", "mark_a", "mark_b", "body_a", "body_b"]].itertuples(index=False, name=None):
                if np.count_nonzero(np.frombuffer(mark_a, dtype=np.uint16) != np.frombuffer(mark_b, dtype=np.uint16)) > MOST_DIFFERENCES:
                    keep.append(False)
                    continue
                if b != known:
                    known, of = b, shingle_set(body_b)
                other = shingle_set(body_a)
                common = len(np.intersect1d(of, other, assume_unique=True))
                keep.append(100 * common >= LEAST_PERCENT * (len(of) + len(other) - common))
            yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]

    both = pairs.join(bodies.toDF("a", "mark_a", "body_a"), "a").join(bodies.toDF("b", "mark_b", "body_b"), "b")
    return both.select("a", "b", "mark_a", "mark_b", "body_a", "body_b").mapInPandas(alike, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", stages: tables.Stages | None = None) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    ``component_id`` is the smallest doc_id that a chain of links reaches. A
    null doc_id never names a component unless all its members have none.
    """
    stages = stages or tables.Stages(docs.sparkSession, "near-duplicates")
    described = stages.keep(describe(docs, doc_id, text), "signatures")
    sets = stages.keep(described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("sample"),
        F.min("signature").alias("signature")), "sets")
    entry = Window.partitionBy("entry")
    # One order for all entries: members of a large group then meet the same few pivots everywhere.
    pivot = F.min(F.struct(F.xxhash64("node").alias("h"), "node")).over(entry)["node"]
    met = index_entries(sets).withColumn("n", F.count("*").over(entry)).withColumn("pivot", pivot).where("n > 1").drop("n")
    met = stages.keep(met, "entries")

    pairs = stages.keep(met.where("node <> pivot").select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct(), "pairs")
    samples = sets.join(met.select("node").distinct(), "node").select("node", "signature", F.col("sample.doc_id").alias("of"), "sample.version")
    bodies = identified(docs, doc_id, text).join(samples, "version").where(F.col("id").eqNullSafe(F.col("of")))
    bodies = stages.keep(bodies.select("node", "signature", "body"), "bodies")
    links = stages.keep(confirmed(pairs, bodies), "links")
    groups = connected_components(stages, links)

    placed = met.select("entry", "slot", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = placed.groupBy("entry").agg((F.min("component") < F.max("component")).alias("open")).where("open").select("entry")
    placed = stages.keep(placed.join(spread, "entry"), "open-entries")
    rest = stages.keep(close_pairs(placed, bodies), "pairs")
    more = stages.keep(confirmed(rest.join(pairs, ["a", "b"], "left_anti"), bodies), "links")
    groups = connected_components(stages, links.union(more))

    members = sets.select("node", "first").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(names, "component").select("node", "component_id")
    out = described.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(tables.documents(spark, data_dir).select("doc_id", "text"))
