"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and is evaluated on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
# Text layout of logger sample times (UTC, no zone).
SAMPLE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# A cast reads texts of this form in the same way, and faster than a parser for a given layout.
_PLAIN_TIME = r"^[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"
UNKNOWN = "unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sample_time(text: str | Column) -> Column:
    """Parse logger time text; unparseable text (e.g. a zeroed date) gives NULL."""
    plain = col(text).rlike(_PLAIN_TIME)
    return F.when(plain, col(text).try_cast("timestamp")).otherwise(F.try_to_timestamp(col(text), F.lit(SAMPLE_TIME_FORMAT)))


def micros(ts: str | Column) -> Column:
    """Timestamp as integer microseconds since the epoch."""
    return F.unix_micros(col(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(1_000_000.0)


def clean_label(text: str | Column) -> Column:
    """Observer labels: case and surrounding white space carry no meaning."""
    return F.lower(F.trim(col(text)))


def norm3(x: str | Column, y: str | Column, z: str | Column) -> Column:
    """Euclidean norm of a 3-vector; NULL if any component is NULL."""
    return F.sqrt(col(x) * col(x) + col(y) * col(y) + col(z) * col(z))


def pitch_deg(x: str | Column, y: str | Column, z: str | Column) -> Column:
    return F.degrees(F.atan2(col(x), F.sqrt(col(y) * col(y) + col(z) * col(z))))


def roll_deg(x: str | Column, y: str | Column, z: str | Column) -> Column:
    return F.degrees(F.atan2(col(y), F.sqrt(col(x) * col(x) + col(z) * col(z))))


def calibrate(raw: str | Column, offset: str | Column, scale: str | Column) -> Column:
    """(raw - offset) / scale, or raw - offset when the scale is 0."""
    shifted = col(raw) - col(offset)
    return F.when(col(scale) == 0, shifted).otherwise(shifted / col(scale))


def rotate(matrix: Sequence[Sequence[float]], x: str | Column, y: str | Column, z: str | Column) -> tuple[Column, Column, Column]:
    """R·v for a fixed 3×3 matrix; each output reads the original axes.

    A zero matrix entry drops its term, so a NULL axis only reaches the
    outputs that actually use it.
    """
    comps = (col(x), col(y), col(z))
    out = []
    for row in matrix:
        terms = [F.lit(float(w)) * c for w, c in zip(row, comps) if w != 0]
        expr = terms[0] if terms else F.lit(0.0)
        for t in terms[1:]:
            expr = expr + t
        out.append(expr)
    return out[0], out[1], out[2]


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    """Deterministic pseudo-random order key: md5 of ``seed:key``.

    It depends only on the seed and the key, never on partitioning or input
    order, so seeded choices are stable across runs and cluster sizes.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append(F.coalesce(col(k).cast("string"), F.lit("\u0000")))
    return F.md5(F.concat(*parts))


def hash_bucket(hex_hash: str | Column, bits: int = 16) -> Column:
    """Leading ``bits`` of a hex md5 as an integer, an order-preserving bucket."""
    digits = max(1, bits // 4)
    return F.conv(F.substring(col(hex_hash), 1, digits), 16, 10).cast("long")
