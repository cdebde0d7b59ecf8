"""Zero-phase Butterworth filtering of ordered series.

Design follows Butterworth (1930) through the analog prototype, frequency
transformation and the bilinear transform with pre-warping (cut-offs are
relative to the Nyquist frequency). Filtering runs the filter forward and
then backward over the series extended at each true end by an odd
reflection of ``3 · max(len(a), len(b))`` samples, each pass starting from
the steady-state filter state scaled by its first input value.

A pass is computed as a convolution with the filter's impulse response,
truncated where it has decayed below double precision, plus the response to
the initial state; both are exact to rounding and run as vectorised FFTs.

Long series are filtered in chunks of consecutive rows, each carrying
copies of ``margin`` neighbouring rows on both sides, as many as the
impulse response is long. The filter's memory of anything beyond the margin
has decayed below double precision, so chunked output equals whole-series
output to rounding, and no task ever holds a whole recording.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.operators.series import DEFAULT_CHUNK_ROWS, halo_chunks


def _prototype(order: int) -> np.ndarray:
    """Poles of the analog Butterworth low-pass prototype (cut-off 1 rad/s)."""
    m = np.arange(-order + 1, order, 2)
    return -np.exp(1j * np.pi * m / (2 * order))


def _bilinear(z: np.ndarray, p: np.ndarray, k: float, fs: float = 2.0):
    fs2 = 2.0 * fs
    degree = len(p) - len(z)
    zd = np.concatenate([(fs2 + z) / (fs2 - z), -np.ones(degree)])
    pd_ = (fs2 + p) / (fs2 - p)
    kd = k * np.real(np.prod(fs2 - z) / np.prod(fs2 - p))
    return zd, pd_, kd


def butterworth(order: int, cutoff, btype: str = "low") -> tuple[np.ndarray, np.ndarray]:
    """Transfer-function coefficients ``(b, a)`` of a digital Butterworth filter.

    ``cutoff`` is a fraction of the Nyquist frequency (a pair for ``band``).
    A band-pass filter has twice the given order.
    """
    fs = 2.0
    p = _prototype(order)
    z = np.array([], dtype=complex)
    k = 1.0
    warp = lambda w: 2.0 * fs * math.tan(math.pi * w / fs)
    if btype == "low":
        wo = warp(cutoff)
        z, p, k = z * wo, p * wo, k * wo ** len(p)
    elif btype == "high":
        wo = warp(cutoff)
        degree = len(p)
        k = k * np.real(1.0 / np.prod(-p))
        z, p = np.zeros(degree, dtype=complex), wo / p
    elif btype == "band":
        w1, w2 = warp(cutoff[0]), warp(cutoff[1])
        bw, wo = w2 - w1, math.sqrt(w1 * w2)
        degree = len(p)
        p_lp = p * bw / 2.0
        root = np.sqrt(p_lp ** 2 - wo ** 2)
        p = np.concatenate([p_lp + root, p_lp - root])
        z = np.zeros(degree, dtype=complex)
        k = k * bw ** degree
    else:
        raise ValueError(f"unknown filter type {btype!r}")
    zd, pdig, kd = _bilinear(z, p, k, fs)
    b = np.real(kd * np.poly(zd))
    a = np.real(np.poly(pdig))
    return b, a


def steady_state(b: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Filter state of a step response at rest (per unit input), for direct form II transposed."""
    n = max(len(a), len(b))
    b = np.r_[b, np.zeros(n - len(b))] / a[0]
    a = np.r_[a, np.zeros(n - len(a))] / a[0]
    companion = np.zeros((n - 1, n - 1))
    companion[0, :] = -a[1:]
    companion[1:, :-1] = np.eye(n - 2)
    lhs = np.eye(n - 1) - companion.T
    rhs = b[1:] - a[1:] * b[0]
    return np.linalg.solve(lhs, rhs)


def _run(b: np.ndarray, a: np.ndarray, x0: float, state: np.ndarray, steps: int) -> np.ndarray:
    """Output of ``steps`` samples of direct form II transposed, input ``x0`` then zeros."""
    n = len(state) + 1
    z = list(state)
    out = np.empty(steps)
    x = x0
    for t in range(steps):
        y = b[0] * x + z[0]
        for i in range(n - 2):
            z[i] = b[i + 1] * x + z[i + 1] - a[i + 1] * y
        z[n - 2] = b[n - 1] * x - a[n - 1] * y
        out[t] = y
        x = 0.0
    return out


def response_length(a: np.ndarray, tolerance: float = 1e-17) -> int:
    """Samples until the slowest pole has decayed below ``tolerance``."""
    r = float(np.max(np.abs(np.roots(a)))) if len(a) > 1 else 0.0
    if r <= 0.0:
        return len(a)
    return int(math.ceil(math.log(tolerance) / math.log(r))) + 4 * len(a)


class ZeroPhase:
    """Forward-backward filtering with ``(b, a)``, vectorised over columns."""

    def __init__(self, b: np.ndarray, a: np.ndarray):
        n = max(len(a), len(b))
        self.b = np.r_[b, np.zeros(n - len(b))] / a[0]
        self.a = np.r_[a, np.zeros(n - len(a))] / a[0]
        self.zi = steady_state(self.b, self.a)
        self.length = response_length(self.a)
        self.impulse = _run(self.b, self.a, 1.0, np.zeros(n - 1), self.length)
        self.free = _run(self.b, self.a, 0.0, self.zi, self.length)
        self.padlen = 3 * n

    def _pass(self, x: np.ndarray) -> np.ndarray:
        """One causal pass over the rows of ``x`` (time on axis 0), starting at steady state."""
        rows = x.shape[0]
        size = 1 << int(math.ceil(math.log2(rows + self.length)))
        spec = np.fft.rfft(x, size, axis=0) * np.fft.rfft(self.impulse, size)[:, None]
        y = np.fft.irfft(spec, size, axis=0)[:rows]
        head = min(rows, self.length)
        y[:head] += self.free[:head, None] * x[0][None, :]
        return y

    def apply(self, x: np.ndarray, pad_start: bool = True, pad_end: bool = True) -> np.ndarray:
        """Forward then backward pass; odd reflection at the ends marked as true series ends.

        A series too short for the usual padding is reflected as far as it goes.
        """
        e = min(self.padlen, x.shape[0] - 1)
        parts = []
        if pad_start:
            parts.append(2 * x[0] - x[e:0:-1])
        parts.append(x)
        if pad_end:
            parts.append(2 * x[-1] - x[-2:-(e + 2):-1])
        ext = np.concatenate(parts, axis=0)
        y = self._pass(ext)
        y = self._pass(y[::-1])[::-1]
        lo = e if pad_start else 0
        return y[lo:lo + x.shape[0]]


@dataclass(frozen=True)
class Design:
    """A filter in hertz, to be fitted to the sampling rate of each series.

    A cut-off at or above half a rate is set just below it, as the series
    holds nothing beyond.
    """

    order: int
    cutoff: tuple[float, ...]
    btype: str
    highest: float = 0.98

    @functools.lru_cache(maxsize=64)
    def at(self, rate_hz: float) -> ZeroPhase:
        share = [min(c / (rate_hz / 2.0), self.highest) for c in self.cutoff]
        return ZeroPhase(*butterworth(self.order, share if len(share) > 1 else share[0], self.btype))


def filter_series(
    samples: DataFrame,
    design: Design,
    rate: str = "rate",
    columns: Sequence[str] = ("acc_x", "acc_y", "acc_z"),
    key: str = "recording_id",
    idx: str = "idx",
    n_col: str = "n_rec",
    margin: str = "margin",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Zero-phase filter ``columns`` of every series; returns ``key, idx`` and the filtered columns.

    ``rate`` names the series' sampling rate and ``margin`` the length of its
    filter's response (``response_rows``), so one pass serves all rates. NULL
    values are bridged by linear interpolation for filtering and stay NULL in
    the output.
    """
    cols = list(columns)
    base = samples.select(key, idx, n_col, rate, margin, *cols)
    chunked, _ = halo_chunks(base, [key], idx, F.col(margin), F.col(margin), chunk_rows)
    schema = T.StructType(
        [T.StructField(key, samples.schema[key].dataType), T.StructField(idx, T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in cols]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(idx)
        zp = design.at(float(pdf[rate].iloc[0]))
        n_total = int(pdf[n_col].iloc[0])
        core = pdf["_core"].to_numpy()
        positions = pdf[idx].to_numpy()
        out = pd.DataFrame({key: pdf[key].to_numpy()[core], idx: positions[core].astype("int64")})
        values = pdf[cols].astype("float64")
        missing = values.isna().to_numpy()
        res = np.full(values.shape, np.nan)
        filled = values.interpolate(limit_direction="both").to_numpy()
        usable = ~np.isnan(filled).any(axis=0)
        if usable.any():
            res[:, usable] = zp.apply(filled[:, usable], positions[0] == 0, positions[-1] == n_total - 1)
        res[missing] = np.nan
        for j, c in enumerate(cols):
            out[c] = res[core, j]
        return out

    out = chunked.groupBy(key, "_chunk").applyInPandas(run, schema)
    # NaN marks "no value" inside the kernel; the table uses NULL.
    return out.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def response_rows(design: Design, rate: Column) -> Column:
    """Rows that the filter for a sampling rate remembers."""
    @F.pandas_udf("long")
    def length(rates: pd.Series) -> pd.Series:
        return rates.map(lambda r: design.at(float(r)).length)

    return length(rate)
