"""Fill-in-the-middle transformation of training texts.

A text is cut into units (a word with the white space before it; white space
at the end is a unit too) and its units into a prefix, a middle and a suffix.
A share of the texts is then written with the middle last, each part behind
its mark, so that a model learns to fill gaps; the others stay plain. Which
texts and which cuts depends on the seed and the document's id alone.

Every batch runs through ``pyarrow.compute``: the texts become lists of
units, the lists are flattened with the index of their text, units are
numbered within their text and filtered by part, and each part is put
together again by joining its list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import tables

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percentage of texts that are rearranged, and of those the percentage that starts with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42
#: Bytes of text that a task cuts into units at once; a longer text is cut on its own.
BATCH_BYTES = 8 << 20

# A new unit starts where white space follows anything else. The byte 0xFF occurs in no UTF-8 text.
_BOUNDARY, _CUT = rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])", b"\xff"

RESULT = pa.schema([("id", pa.int64()), ("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.string())])


def draws(doc_id: Column, seed: int = SEED) -> list[Column]:
    """Four numbers below 2^32 that the seed and the id decide; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _modulo(a: pa.Array, b: pa.Array | int) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def _part(units: pa.Array, chosen: pa.Array, counts: pa.Array) -> pa.Array:
    """The chosen units of each text, joined; ``counts`` says how many each text has."""
    kept = pc.filter(units, chosen)
    ends = pc.cumulative_sum(counts).cast(pa.int64())
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), ends])
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, kept), b"").cast(pa.binary())


def rearrange(batch: pa.RecordBatch, marks: tuple[str, str, str] = MARKS, rearranged: int = REARRANGED,
              suffix_first: int = SUFFIX_FIRST) -> pa.RecordBatch:
    """One batch of (id, body, h1, h2, h3, h4) as rows of ``RESULT``."""
    text = batch["body"].cast(pa.binary())
    empty = pc.equal(pc.binary_length(text), 0)
    units = pc.split_pattern(pc.replace_substring_regex(text, pattern=_BOUNDARY, replacement=rb"\1" + _CUT + rb"\2"), pattern=_CUT)
    length = pc.list_value_length(units).cast(pa.int64())
    n = pc.if_else(empty, 0, length)

    cuts = [_modulo(batch[h], pc.add(n, 1)) for h in ("h1", "h2")]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    marked = pc.match_substring_regex(text, pattern="|".join(map(re.escape, marks)).encode())
    plain = pc.or_(pc.or_(empty, marked), pc.greater_equal(_modulo(batch["h3"], 100), rearranged))
    form = pc.if_else(plain, "plain", pc.if_else(pc.less(_modulo(batch["h4"], 100), suffix_first), "spm", "psm"))

    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    first = pc.subtract(pc.cumulative_sum(length), length)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(first, parents))
    in_prefix = pc.less(ordinal, pc.take(low, parents))
    in_suffix = pc.greater_equal(ordinal, pc.take(high, parents))
    prefix = _part(flat, in_prefix, low)
    middle = _part(flat, pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(high, low))
    suffix = _part(flat, in_suffix, pc.subtract(length, high))

    p, s, m = (pa.scalar(mark.encode(), pa.binary()) for mark in marks)
    no_gap = pa.scalar(b"", pa.binary())
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, no_gap)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, no_gap)
    output = pc.if_else(plain, text, pc.if_else(pc.equal(form, "spm"), spm, psm))
    none = pa.scalar(None, pa.int64())
    chars = [pc.if_else(plain, none, pc.utf8_length(part.cast(pa.string())).cast(pa.int64())) for part in (prefix, middle)]
    return pa.record_batch([batch["id"], n, form, *chars, output.cast(pa.string())], schema=RESULT)


def bounded(batch: pa.RecordBatch, column: str, most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold at most so many bytes, or one row."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(batch[column]).to_pylist()):
        if i > start and held + size > most_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED, marks: tuple[str, str, str] = MARKS,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(doc_id, n_units, form, prefix_chars, middle_chars, output), one row per row of ``docs``.

    ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix,
    middle) or ``spm`` (suffix, prefix, middle). Empty texts and texts that
    hold a mark stay plain. A null text counts as empty; rows that share an id
    are drawn alike; other columns are ignored.
    """
    body = F.coalesce(F.make_valid_utf8(F.col(text)), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), body.alias("body"),
                       *[h.alias(f"h{i}") for i, h in enumerate(draws(F.col(doc_id), seed), 1)])

    def run(batches):
        for batch in batches:
            for some in bounded(batch, "body"):
                yield rearrange(some, marks, rearranged, suffix_first)

    schema = "id long, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", doc_id)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, sizes and digests of every document after the transformation, and of the text rebuilt from it."""
    done = fill_in_middle(tables.documents(spark, data_dir))
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
