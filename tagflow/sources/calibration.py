"""Calibration of raw axes from static pose readings.

A logger held still with an axis pointing up reads ``offset + scale`` on it,
and pointing down ``offset - scale``. With ``p`` and ``m`` the mean readings
in the two poses, ``offset = (p + m) / 2`` and ``scale = (p - m) / 2``. An
axis without both poses keeps the identity (offset 0, scale 1).

The estimate is one aggregation over the pose table, producing a one-row
parameter table. Its six numbers are read back as parameters and applied to
the samples as literals, so calibrating adds no join and no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.functions.expressions import AXES, calibrate

# Pose-name patterns per axis, in priority order: a pose row belongs to the
# positive (negative) set of axis a if its lower-cased name contains the first
# of these patterns that any row contains. Matched literally.
POSITIVE_POSE_PATTERNS = ("+{a}", "pos_{a}", "{a}_up")
NEGATIVE_POSE_PATTERNS = ("-{a}", "neg_{a}", "{a}_down")
# Name fragments marking the up and down columns of the wide layout.
WIDE_POSITIVE_TOKENS = ("up", "pos", "+", "plus")
WIDE_NEGATIVE_TOKENS = ("down", "neg", "-", "minus")

PARAM_COLUMNS = ("x_offset", "y_offset", "z_offset", "x_scale", "y_scale", "z_scale")
PARAM_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in PARAM_COLUMNS])


def _first_matching_mean(pose: Column, value: str, patterns: Sequence[str]) -> Column:
    """Mean of ``value`` over the rows of the first pattern that any row matches."""
    pick = None
    for p in patterns:
        hit = pose.contains(F.lit(p))
        has = F.coalesce(F.max(hit.cast("int")), F.lit(0)) > 0
        mean = F.avg(F.when(hit, F.col(value)))
        pick = F.when(has, mean) if pick is None else pick.when(has, mean)
    return pick


def _params_from_means(means: dict[str, tuple[Column, Column]]) -> list[Column]:
    cols = []
    for a in AXES:
        p, m = means[a]
        ok = p.isNotNull() & m.isNotNull()
        cols.append(F.when(ok, (p + m) / 2).otherwise(F.lit(0.0)).alias(f"{a}_offset"))
    for a in AXES:
        p, m = means[a]
        ok = p.isNotNull() & m.isNotNull()
        cols.append(F.when(ok, (p - m) / 2).otherwise(F.lit(1.0)).alias(f"{a}_scale"))
    return cols


def estimate_calibration(poses: DataFrame, pose_col: str = "orientation") -> DataFrame:
    """One-row parameter table from the long layout (one row per static reading)."""
    pose = F.lower(F.col(pose_col))
    aggs = []
    for a in AXES:
        p = _first_matching_mean(pose, f"acc_{a}", [t.format(a=a) for t in POSITIVE_POSE_PATTERNS])
        m = _first_matching_mean(pose, f"acc_{a}", [t.format(a=a) for t in NEGATIVE_POSE_PATTERNS])
        aggs += [p.alias(f"_p_{a}"), m.alias(f"_m_{a}")]
    means = poses.agg(*aggs)
    return means.select(*_params_from_means({a: (F.col(f"_p_{a}"), F.col(f"_m_{a}")) for a in AXES}))


def wide_pose_columns(columns: Sequence[str], axis: str) -> tuple[str | None, str | None]:
    """First up and first down column for ``axis`` in a wide calibration table."""
    def first(tokens: Sequence[str]) -> str | None:
        for c in columns:
            low = c.lower()
            if axis in low and any(t in low for t in tokens):
                return c
        return None

    return first(WIDE_POSITIVE_TOKENS), first(WIDE_NEGATIVE_TOKENS)


def estimate_calibration_wide(wide: DataFrame, key: str = "reading_id") -> DataFrame:
    """One-row parameter table from the wide layout (an up and a down column per axis)."""
    columns = [c for c in wide.columns if c != key]
    aggs = []
    for a in AXES:
        up, down = wide_pose_columns(columns, a)
        aggs.append((F.avg(up) if up else F.lit(None).cast("double")).alias(f"_p_{a}"))
        aggs.append((F.avg(down) if down else F.lit(None).cast("double")).alias(f"_m_{a}"))
    means = wide.agg(*aggs)
    return means.select(*_params_from_means({a: (F.col(f"_p_{a}"), F.col(f"_m_{a}")) for a in AXES}))


def identity_params(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(0.0, 0.0, 0.0, 1.0, 1.0, 1.0)], PARAM_SCHEMA)


def params_dict(params: DataFrame | dict) -> dict[str, float]:
    """The six parameters as numbers; missing values mean identity."""
    row = params if isinstance(params, dict) else (params.first() or {})
    row = row.asDict() if hasattr(row, "asDict") else dict(row)
    out = {}
    for a in AXES:
        off, sc = row.get(f"{a}_offset"), row.get(f"{a}_scale")
        out[f"{a}_offset"] = 0.0 if off is None else float(off)
        out[f"{a}_scale"] = 1.0 if sc is None else float(sc)
    return out


def apply_calibration(samples: DataFrame, params: DataFrame | dict, axes: Sequence[str] = AXES) -> DataFrame:
    """Replace raw ``acc_*`` with ``(raw - offset) / scale`` (``raw - offset`` if the scale is 0).

    Axes missing from ``samples`` are skipped.
    """
    p = params_dict(params)
    present = [a for a in axes if f"acc_{a}" in samples.columns]
    cal = {
        f"acc_{a}": calibrate(f"acc_{a}", F.lit(p[f"{a}_offset"]), F.lit(p[f"{a}_scale"]))
        for a in present
    }
    return samples.withColumns(cal)


def write_params(params: DataFrame, path: str) -> None:
    """Save the parameters as one JSON document (a single-line file in ``path``)."""
    params.coalesce(1).write.mode("overwrite").json(path)


def read_params(spark: SparkSession, path: str) -> DataFrame:
    """Read parameters saved by ``write_params`` or an indented JSON file."""
    return spark.read.schema(PARAM_SCHEMA).option("multiLine", True).json(path)


def params_to_json(row: dict) -> str:
    return json.dumps({c: float(row[c]) for c in PARAM_COLUMNS}, indent=2)
