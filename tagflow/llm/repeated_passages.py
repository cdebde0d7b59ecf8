"""Removal of long passages that occur more than once in a corpus.

Every byte that is covered by a 400-byte string which also starts anywhere
else is removed. A suffix index of a whole corpus fits no machine, so the
strings are dealt out first, by their own content:

1. The smallest hash among the 32-byte grams of a string is its anchor.
   Neighbouring strings share it, and form one unit with a common core. Equal
   strings always fall into units with equal cores.
2. A unit whose core occurs once holds nothing that repeats. Units with equal
   bytes all repeat as a whole.
3. Different units with one core are indexed together, one copy of each, and
   the index tells which of their strings repeat.
4. A passage that many documents hold in different surroundings can give one
   core more units than an index takes. Their strings are dealt out again as
   smaller units with longer cores. At last each unit is a single string and
   its own core, so that counting decides and no index is needed.

Matches never cross documents. Null texts count as empty.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import tables
from tagflow.llm.shingles import mix
from tagflow.llm.suffix_index import repeats

LEAST_BYTES = 400
GRAM = 32
#: Strings of one unit start within so many bytes: at first, and each time the units of overfull cores are dealt out again.
UNIT_STARTS = (128, 16, 1)
#: Bytes that are put into one suffix index, and the most that the units of one core may bring into it.
INDEX_BYTES = 2 << 20
_GRAMS = LEAST_BYTES - GRAM + 1
_PLACE_BITS = 24
_SLICE = 1 << 22
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(str(base))
    if known is None or len(known) < n:
        steps = np.full(max(1 << 16, 2 * n), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[str(base)] = np.multiply.accumulate(steps)
    return known[:n]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    h, width = _BYTE[data], 1
    while width < GRAM:
        h = mix(h[:-width] * _ODD + h[width:]) if width in (4, 16) else h[:-width] * _BYTE[width] + h[width:]
        width *= 2
    return mix(h)


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    padded[:len(x)] = x
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).reshape(-1)
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def units(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(start, starts, core, body) of each unit: its first string, how many there are, and hashes of core and bytes."""
    if len(data) < LEAST_BYTES:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    grams = gram_hashes(data)
    place = np.arange(len(grams), dtype=np.uint64)
    bits = np.uint64(_PLACE_BITS)
    least = sliding_least(grams >> bits << bits | place, _GRAMS)
    anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    string = np.arange(len(anchor))
    share = (anchor - string) // width
    start = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (share[1:] != share[:-1])])
    starts = np.diff(start, append=len(anchor))
    sums = np.r_[np.uint64(0), np.cumsum(grams * _power(_ODD, len(grams)))]
    back = _power(_ODD_INVERSE, len(grams))

    def hashed(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))

    near, far = share[start] * width, np.minimum((share[start] + 1) * width, _GRAMS) - 1
    core = hashed(anchor[start] - near, anchor[start] - far + _GRAMS)
    return start, starts, core, hashed(start, start + starts - 1 + _GRAMS)


_UNIT = "row long, start int, starts int, core long, body long"


def _unit_columns(row: int, at: int, data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    start, starts, core, body = units(data, width)
    return np.full(len(start), row), start + at, starts, core.view(np.int64), body.view(np.int64)


def _unit_frame(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("row", "start", "starts", "core", "body"), map(np.concatenate, zip(*parts)))))


def all_units(texts: DataFrame) -> DataFrame:
    """Units of every text (row, body), very long ones in overlapping slices."""

    def rows(batches):
        for batch in batches:
            out = []
            for row, text in zip(batch["row"], batch["text"]):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                for at in range(0, max(1, len(data) - LEAST_BYTES + 1), _SLICE):
                    out.append(_unit_columns(row, at, data[at:at + _SLICE + LEAST_BYTES - 1], UNIT_STARTS[0]))
                if len(out) >= 2000:
                    yield _unit_frame(out)
                    out = []
            if out:
                yield _unit_frame(out)

    return texts.mapInPandas(rows, _UNIT)


def cut_out(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """The bytes of one copy of each wanted unit."""

    def cut(batches):
        for batch in batches:
            for row, text, wanted in zip(batch["row"], batch["text"], batch["wanted"]):
                data = text.encode()
                yield pd.DataFrame([(row, w["start"], w["starts"], w["core"], w["body"], data[w["start"]:w["start"] + w["starts"] - 1 + LEAST_BYTES])
                                    for w in wanted], columns=["row", "start", "starts", "core", "body", "data"])

    wanted = wanted.groupBy("at.row").agg(F.collect_list(F.struct("core", "body", "at.start", "starts")).alias("wanted"))
    return texts.join(wanted, "row").select("row", "text", "wanted").mapInPandas(cut, f"{_UNIT}, data binary")


def smaller_units(pieces: DataFrame, width: int) -> DataFrame:
    """The strings of units that were cut out, as units of at most ``width`` strings."""

    def rows(batches):
        for batch in batches:
            if len(batch):
                yield _unit_frame([_unit_columns(row, at, np.frombuffer(data, dtype=np.uint8), width)
                                   for row, at, data in zip(batch["row"], batch["start"], batch["data"])])

    return pieces.mapInPandas(rows, _UNIT)


def index_ranges(sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges to index together: whole cores, up to ``INDEX_BYTES`` unless one core alone has more.

    ``starts`` holds the first row of each core and, last, the end of all.
    """
    total, begin = np.r_[0, np.cumsum(sizes)], starts[0]
    for start, end in zip(starts, starts[1:]):
        if start > begin and total[end] - total[begin] > INDEX_BYTES:
            yield begin, start
            begin = start
    if starts[-1] > begin:
        yield begin, starts[-1]


def indexed(different: DataFrame, texts: DataFrame) -> DataFrame:
    """(core, body, low, high): strings low..high-1 of a unit repeat, for units that differ but share a core."""

    def search(rows: pd.DataFrame):
        symbols = np.concatenate([np.r_[np.frombuffer(d, dtype=np.uint8).astype(np.int16) + 1, np.int16(0)] for d in rows["data"]])
        found, at = repeats(symbols, LEAST_BYTES), 0
        for core, body, starts, data in rows[["core", "body", "starts", "data"]].itertuples(index=False, name=None):
            edges = np.flatnonzero(np.diff(np.r_[False, found[at:at + starts], False]))
            yield from ((core, body, int(a), int(b)) for a, b in edges.reshape(-1, 2))
            at += len(data) + 1

    def index(batches):
        """Whole groups of one core are gathered until they fill an index."""
        rest, size = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rest.append(batch)
                size += batch["data"].str.len().sum()
                if size < INDEX_BYTES:
                    continue
            if not rest:
                continue
            rows = pd.concat(rest, ignore_index=True).drop_duplicates(["core", "body"])
            cores, sizes = rows["core"].to_numpy(), rows["data"].str.len().to_numpy()
            starts = np.r_[np.flatnonzero(np.r_[True, cores[1:] != cores[:-1]]), len(rows)]
            open_from = starts[-1] if batch is None else starts[-2]
            for begin, end in index_ranges(sizes, starts[starts <= open_from]):
                yield pd.DataFrame(search(rows.iloc[begin:end]), columns=["core", "body", "low", "high"])
            rest, size = [rows.iloc[open_from:]], 0

    pieces = cut_out(different, texts).select("core", "body", "starts", "data")
    return pieces.repartition("core").sortWithinPartitions("core").mapInPandas(index, "core long, body long, low int, high int")


def repeated_spans(texts: DataFrame, stages: tables.Stages) -> DataFrame:
    """(row, begin, end) of neighbouring strings that repeat, for texts (row, text)."""
    found, spans = all_units(texts), []
    for smaller in (*UNIT_STARTS[1:], None):
        found = stages.keep(found, "units")
        bodies = found.groupBy("core", "body").agg(F.count("*").alias("n"), F.min("starts").alias("starts"), F.min(F.struct("row", "start")).alias("at"))
        cores = found.groupBy("core").agg(F.count("*").alias("of_core"), (F.min("body") < F.max("body")).alias("differ")).where("of_core > 1")
        bodies = stages.keep(bodies.join(cores.drop("of_core"), "core"), "bodies")
        different = bodies.where("differ")
        size = F.sum(F.col("starts") + (LEAST_BYTES - 1))
        overfull = stages.keep(different.groupBy("core").agg(size.alias("size")).where(F.col("size") > INDEX_BYTES).select("core"), "overfull")
        parts = indexed(different.join(F.broadcast(overfull), "core", "left_anti"), texts)
        whole = bodies.where("n > 1").select("core", "body", F.lit(0).alias("low"), F.col("starts").alias("high"))
        repeated = stages.keep(whole.union(parts.join(bodies.where("n > 1"), ["core", "body"], "left_anti")), "repeated")
        spans.append(found.join(repeated, ["core", "body"]).select(
            "row", (F.col("start") + F.col("low")).alias("begin"), (F.col("start") + F.col("high") - 1 + LEAST_BYTES).alias("end")))
        if smaller is None or overfull.isEmpty():
            break
        # One copy of each unit is enough: those with more copies repeat as a whole.
        found = smaller_units(cut_out(different.join(F.broadcast(overfull), "core", "left_semi"), texts), smaller)
    return functools.reduce(DataFrame.union, spans)


def without_repeats(docs: DataFrame, stages: tables.Stages) -> DataFrame:
    """(doc_id, text, spans) for docs (doc_id, text): byte ranges to remove, merged and in order."""
    texts = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts.select("row", "text"), stages).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return texts.join(spans, "row", "left").drop("row")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each document, and a digest of what stays."""

    def digest(batches):
        for batch in batches:
            out = []
            for doc_id, text, spans in batch.itertuples(index=False, name=None):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int32)
                if spans is not None:
                    np.add.at(change, [s["begin"] for s in spans], 1)
                    np.add.at(change, [s["end"] for s in spans], -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1)
                out.append((doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"], dtype=object)

    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return tables.map_frames(
        without_repeats(docs, tables.Stages(spark, "passages")).select("doc_id", "text", "spans"), digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
