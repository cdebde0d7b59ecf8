"""Ingest of raw logger downloads into the typed, ordered sample table.

Raw rows carry a surrogate recording key, the sample time as text and three
raw axes. Ingest parses the time (UTC), resolves the external recording id,
sets aside rows it cannot use (with a reason) and numbers every recording's
samples by time, then by ``sample_id``, so that late rows take their place by
time and repeated downloads stay as separate rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.expressions import parse_sample_time
from tagflow.operators.series import DEFAULT_TIME_BUCKET_SECONDS, index_series

# Accepted source column names per role, in priority order (first present wins).
# The generic "id" comes last on purpose, so a row key is never taken for the recording.
ENTITY_ALIASES = ("bird_id", "individual_id", "tag_id", "animal_id", "recording_id", "device_id", "logger_id", "id")
TIME_ALIASES = ("timestamp", "time", "datetime", "date_time", "dt")
AXIS_ALIASES = {
    "x": ("acc_x", "acceleration_x", "x", "ax", "accX", "accx"),
    "y": ("acc_y", "acceleration_y", "y", "ay", "accY", "accy"),
    "z": ("acc_z", "acceleration_z", "z", "az", "accZ", "accz"),
}

SAMPLE_COLUMNS = ("sample_id", "recording_id", "external_id", "ts", "idx", "acc_x", "acc_y", "acc_z")


def resolve_columns(
    columns: Sequence[str],
    overrides: Mapping[str, str] | None = None,
    entity_aliases: Sequence[str] = ENTITY_ALIASES,
) -> dict[str, str]:
    """Map canonical roles (recording_id, datetime, acc_x/y/z) to source columns.

    ``overrides`` pins a role to a column. The generic ``id`` is tried last so
    that a row key is not taken for the recording. A missing role is an error.
    """
    overrides = dict(overrides or {})
    found: dict[str, str] = {}

    def pick(role: str, options: Sequence[str]) -> None:
        if role in overrides:
            found[role] = overrides[role]
            return
        for o in options:
            if o in columns:
                found[role] = o
                return
        raise ValueError(f"no column for {role} among {list(columns)}")

    pick("recording_id", entity_aliases)
    pick("datetime", TIME_ALIASES)
    for a, opts in AXIS_ALIASES.items():
        pick(f"acc_{a}", opts)
    return found


def normalize_raw(raw: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Rename a raw sample table to canonical names and types."""
    m = resolve_columns(raw.columns, overrides)
    key = "sample_id" if "sample_id" in raw.columns else None
    cols = [F.col(key).cast("long").alias("sample_id")] if key else [F.monotonically_increasing_id().alias("sample_id")]
    cols += [
        F.col(m["recording_id"]).alias("recording_id"),
        F.col(m["datetime"]).cast("string").alias("datetime"),
        *[F.col(m[f"acc_{a}"]).cast("double").alias(f"acc_{a}") for a in "xyz"],
    ]
    return raw.select(*cols)


def parse_samples(raw: DataFrame) -> DataFrame:
    """Canonical raw samples with the parsed UTC time ``ts`` (NULL if unparseable)."""
    return normalize_raw(raw).withColumn("ts", parse_sample_time("datetime"))


def _with_recordings(parsed: DataFrame, recordings: DataFrame) -> DataFrame:
    recs = recordings.select(
        F.col("id").alias("_rec_id"),
        F.col("recording_id").alias("external_id"),
        F.lit(True).alias("_known"),
    )
    return parsed.join(recs, parsed["recording_id"] == recs["_rec_id"], "left").drop("_rec_id")


def classify_samples(raw: DataFrame, recordings: DataFrame) -> DataFrame:
    """Parsed samples with ``reason``: NULL for usable rows, else why they are set aside."""
    joined = _with_recordings(parse_samples(raw), recordings)
    reason = (
        F.when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("_known").isNull(), F.lit("unknown_recording"))
    )
    return joined.withColumn("reason", reason).drop("_known")


def rejected_samples(raw: DataFrame, recordings: DataFrame) -> DataFrame:
    """Rows that ingest sets aside, with the raw time text and the reason."""
    return (
        classify_samples(raw, recordings)
        .filter(F.col("reason").isNotNull())
        .select("sample_id", "recording_id", "datetime", "reason")
    )


def ingest_samples(
    raw: DataFrame,
    recordings: DataFrame | None = None,
    total: str | None = "n_rec",
    bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Typed, ordered samples: one row per usable raw row, with ``idx``.

    With ``recordings`` given, rows of unknown recordings are dropped and
    ``external_id`` is attached; without it only unparseable times are
    dropped. ``total`` adds each recording's sample count.
    """
    if recordings is None:
        good = parse_samples(raw).filter(F.col("ts").isNotNull()).withColumn("external_id", F.lit(None).cast("string"))
    else:
        good = classify_samples(raw, recordings).filter(F.col("reason").isNull()).drop("reason")
    return index_series(good.drop("datetime"), total=total, bucket_seconds=bucket_seconds)


def sample_table(samples: DataFrame) -> DataFrame:
    """The published columns of the typed sample table."""
    return samples.select(*SAMPLE_COLUMNS)
