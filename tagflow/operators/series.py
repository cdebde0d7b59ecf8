"""Ordered-series primitives that never put one whole series in one task.

A recording is an ordered series keyed by ``recording_id`` with a dense
0-based position ``idx``. A single recording can hold a large share of all
samples, so nothing here uses ``Window.partitionBy(recording_id)`` over the
samples themselves:

* ``number_rows`` assigns positions in two levels: rows are counted per
  (key, bucket) in a small aggregate, cumulative bucket counts give each
  bucket its offset, and rows are ranked only inside their bucket.
* ``over_series`` evaluates bounded row frames (moving means, lags, leads)
  on chunks of ``chunk_rows`` consecutive positions, each carrying copies of
  the few neighbouring rows its frames reach into. Results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagflow.functions.expressions import col, micros

DEFAULT_CHUNK_ROWS = 1 << 16
# One hour of samples per numbering bucket: at most a few hundred thousand rows.
DEFAULT_TIME_BUCKET_SECONDS = 3600
TIME_BUCKET_COLUMN = "ts_bucket"
# Buckets of one hour: ranges of rows at its first instant, then the rest.
_PILES = 1 << 24


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    out: str = "idx",
    total: str | None = None,
    keep_bucket: str | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``keys`` by ``order``.

    ``bucket`` must be monotone in ``order`` (rows of a lower bucket always
    sort first) and ``keys`` must be non-null. Rows are ranked inside their
    (key, bucket); the (key, bucket) count table, far smaller than the data,
    gives each bucket its offset by a running sum. The offsets are joined on
    (key, bucket) after the ranking, so the rows are shuffled once and stay
    partitioned by (key, bucket) for later steps. ``total`` optionally adds
    the row count of each key and ``keep_bucket`` keeps the bucket column
    under that name.
    """
    keys = list(keys)
    d = df.withColumn("_nb", bucket)
    counts = d.groupBy(*keys, "_nb").agg(F.count(F.lit(1)).alias("_nb_n"))
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    cols = [
        *keys,
        "_nb",
        F.coalesce(
            F.sum("_nb_n").over(by_key.orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).cast("long").alias("_nb_off"),
    ]
    if total:
        cols.append(F.sum("_nb_n").over(by_key).cast("long").alias(total))
    offsets = counts.select(*cols)
    rank = F.row_number().over(Window.partitionBy(*keys, "_nb").orderBy(*[col(c) for c in order]))
    ranked = d.withColumn("_nb_rank", rank)
    joined = ranked.join(offsets, [*keys, "_nb"])
    res = joined.withColumn(out, (F.col("_nb_rank") - 1 + F.col("_nb_off")).cast("long")).drop("_nb_rank", "_nb_off")
    return res.withColumnRenamed("_nb", keep_bucket) if keep_bucket else res.drop("_nb")


def time_bucket(ts: str | Column, tiebreak: str | Column, seconds: int = DEFAULT_TIME_BUCKET_SECONDS) -> Column:
    """Numbering bucket of a row: its hour, and for rows at the very start of the hour a range of the tie-breaker.

    A logger whose clock was never set writes one and the same full hour with
    every sample; the second level spreads such a pile over many buckets.
    Buckets grow with (ts, tiebreak); ``bucket_start`` gives the hour back.
    """
    width = F.lit(seconds * 1_000_000)
    hour = F.floor(micros(ts) / width)
    pile = F.greatest(F.lit(0), F.least(F.floor(col(tiebreak) / F.lit(DEFAULT_CHUNK_ROWS)), F.lit(_PILES - 2)))
    return (hour * F.lit(_PILES) + F.when(micros(ts) == hour * width, pile).otherwise(F.lit(_PILES - 1))).cast("long")


def bucket_start(bucket: str | Column, seconds: int = DEFAULT_TIME_BUCKET_SECONDS) -> Column:
    """Start of the hour that a ``time_bucket`` belongs to."""
    return F.timestamp_micros(F.floor(col(bucket) / F.lit(_PILES)) * F.lit(seconds * 1_000_000))


def index_series(
    df: DataFrame,
    key: str = "recording_id",
    ts: str = "ts",
    tiebreak: str = "sample_id",
    out: str = "idx",
    total: str | None = None,
    bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Dense 0-based ``idx`` per series, ordered by time then a unique tie-breaker.

    Keeps the time bucket as ``ts_bucket``; the rows leave partitioned by
    (key, ``ts_bucket``), which per-sample steps such as labelling reuse.
    """
    return number_rows(df, [key], time_bucket(ts, tiebreak, bucket_seconds), [ts, tiebreak], out=out, total=total,
                       keep_bucket=TIME_BUCKET_COLUMN)


def _rows(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _chunk_size(before: int | Column, after: int | Column, chunk_rows: int) -> Column:
    return F.greatest(F.lit(max(chunk_rows, 1)), _rows(before), _rows(after))


def halo_chunks(
    df: DataFrame,
    keys: Sequence[str],
    idx: str,
    before: int | Column,
    after: int | Column,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> tuple[DataFrame, WindowSpec]:
    """Split each series into chunks of consecutive ``idx`` plus margin copies.

    Each row belongs to chunk ``idx div C`` (``_core`` true). A row within
    ``before`` rows of its chunk's end is also copied into the next chunk, and
    one within ``after`` rows of its start into the previous chunk, so every
    frame reaching at most ``before`` rows back and ``after`` ahead sees the
    same rows as on the whole series. The margins may be columns that are
    constant within a series. Returns the rows and the window spec.
    """
    c_rows = _chunk_size(before, after, chunk_rows)
    chunk = F.floor(F.col(idx) / c_rows).cast("long")
    pos = F.col(idx) - chunk * c_rows
    entries = F.array(
        F.struct(chunk.alias("c"), F.lit(True).alias("core")),
        F.when(pos >= c_rows - _rows(before), F.struct((chunk + 1).alias("c"), F.lit(False).alias("core"))),
        F.when((pos < _rows(after)) & (chunk > 0), F.struct((chunk - 1).alias("c"), F.lit(False).alias("core"))),
    )
    exploded = (
        df.withColumn("_halo", F.explode(F.filter(entries, lambda e: e.isNotNull())))
        .withColumn("_chunk", F.col("_halo.c"))
        .withColumn("_core", F.col("_halo.core"))
        .drop("_halo")
    )
    spec = Window.partitionBy(*keys, "_chunk").orderBy(idx)
    return exploded, spec


def over_series(
    df: DataFrame,
    build: Callable[[WindowSpec], dict[str, Column]],
    keys: Sequence[str] = ("recording_id",),
    idx: str = "idx",
    before: int = 0,
    after: int = 0,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add the window columns ``build(spec)`` computed on halo chunks.

    ``build`` may use frames up to ``before`` rows back and ``after`` rows
    ahead on ``spec`` (``rowsBetween``, ``lag``, ``lead``).
    """
    h, spec = halo_chunks(df, list(keys), idx, before, after, chunk_rows)
    return h.withColumns(build(spec)).filter(F.col("_core")).drop("_chunk", "_core")


def join_per_series(samples: DataFrame, table: DataFrame, last_idx: str, keys: Sequence[str] = ("recording_id",),
                    idx: str = "idx", chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Inner join of samples with a table of one row per series, a long series spread over many tasks.

    ``last_idx`` names the table's column with the largest ``idx`` of the series;
    each row is copied once per ``chunk_rows`` positions and joined on those too.
    """
    part = F.floor(F.col(idx) / F.lit(chunk_rows)).cast("long")
    last = F.floor(F.col(last_idx) / F.lit(chunk_rows)).cast("long")
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop(last_idx)
    return samples.withColumn("_part", part).join(copies, [*keys, "_part"]).drop("_part")


def centred_bounds(width: int) -> tuple[int, int]:
    """Rows before and after the current one in a centred frame of ``width`` rows."""
    width = max(1, int(width))
    return width // 2, (width - 1) // 2


def moving_mean(
    df: DataFrame,
    columns: Sequence[str],
    width: int,
    out: Sequence[str] | None = None,
    keys: Sequence[str] = ("recording_id",),
    idx: str = "idx",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Centred moving mean over ``width`` rows; the frame shrinks at the ends.

    NULL values are ignored; a frame without any value gives NULL.
    """
    b, a = centred_bounds(width)
    out = list(out or columns)

    def build(spec: WindowSpec) -> dict[str, Column]:
        frame = spec.rowsBetween(-b, a)
        return {o: F.avg(c).over(frame) for c, o in zip(columns, out)}

    return over_series(df, build, keys, idx, b, a, chunk_rows)


# Range frames have literal bounds, so positions are divided by the width: half a width is the same for all series.
_WIDTH_SCALE = 1 << 32
# Tells a row at half a width from the next one for widths up to 16,384 rows; logger times resolve 2,000 a second.
_WIDTH_SLACK = 1 << 16


def moving_mean_by_width(
    df: DataFrame,
    columns: Sequence[str],
    width_col: str,
    out: Sequence[str],
    keys: Sequence[str] = ("recording_id",),
    idx: str = "idx",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Centred moving mean whose width is a column that is constant within a series.

    One window serves all widths, however many there are. NULL values are
    ignored; a frame without any value gives NULL.
    """
    before, after = F.floor(F.col(width_col) / 2), F.floor((F.col(width_col) - 1) / 2)
    h, _ = halo_chunks(df, list(keys), idx, before, after, chunk_rows)
    pos = F.col(idx) - F.col("_chunk") * _chunk_size(before, after, chunk_rows)
    h = h.withColumn("_at", F.floor(pos * F.lit(_WIDTH_SCALE) / F.col(width_col)))
    half = _WIDTH_SCALE // 2
    frame = Window.partitionBy(*keys, "_chunk").orderBy("_at").rangeBetween(-half - _WIDTH_SLACK, half - _WIDTH_SLACK)
    means = {o: F.avg(c).over(frame) for c, o in zip(columns, out)}
    return h.withColumns(means).filter(F.col("_core")).drop("_chunk", "_core", "_at")


def with_previous(
    df: DataFrame,
    columns: Sequence[str],
    lag: int = 1,
    prefix: str = "prev_",
    keys: Sequence[str] = ("recording_id",),
    idx: str = "idx",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add the values ``lag`` rows earlier in the same series (NULL at the start)."""

    def build(spec: WindowSpec) -> dict[str, Column]:
        return {f"{prefix}{c}": F.lag(c, lag).over(spec) for c in columns}

    return over_series(df, build, keys, idx, lag, 0, chunk_rows)


def edge_padded_mean(
    df: DataFrame,
    columns: Sequence[str],
    width: int,
    n_col: str,
    keys: Sequence[str] = ("recording_id",),
    idx: str = "idx",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Box filter over ``width`` rows that repeats the first and last values at the ends.

    The series is extended by copies of its end values, so near the start the
    missing rows count as the first value and near the end as the last. A NULL
    among the (extended) values gives NULL. ``n_col`` is the series length.
    Widths below 2 leave values unchanged.
    """
    if width < 2:
        return df
    b, a = centred_bounds(width)
    first, last = F.col(idx) == 0, F.col(idx) == F.col(n_col) - 1
    ends = df.filter(first | last).groupBy(*keys).agg(
        F.max(idx).alias("_last_idx"),
        *[F.max(F.when(first, F.col(c))).alias(f"_first_{c}") for c in columns],
        *[F.max(F.when(last, F.col(c))).alias(f"_last_{c}") for c in columns],
    )

    def build(spec: WindowSpec) -> dict[str, Column]:
        frame = spec.rowsBetween(-b, a)
        res = {}
        for c in columns:
            res[f"_sum_{c}"] = F.sum(c).over(frame)
            res[f"_cnt_{c}"] = F.count(c).over(frame)
            res[f"_rows_{c}"] = F.count(F.lit(1)).over(frame)
        return res

    framed = over_series(df, build, keys, idx, b, a, chunk_rows)
    j = join_per_series(framed, ends, "_last_idx", keys, idx, chunk_rows)
    missing_left = F.greatest(F.lit(0), F.lit(b) - F.col(idx))
    missing_right = F.greatest(F.lit(0), F.col(idx) + F.lit(a) - (F.col(n_col) - 1))
    res = {}
    for c in columns:
        has_null = F.col(f"_cnt_{c}") < F.col(f"_rows_{c}")
        left_part = F.when(missing_left > 0, missing_left * F.col(f"_first_{c}")).otherwise(F.lit(0.0))
        right_part = F.when(missing_right > 0, missing_right * F.col(f"_last_{c}")).otherwise(F.lit(0.0))
        val = (F.col(f"_sum_{c}") + left_part + right_part) / F.lit(float(width))
        res[c] = F.when(has_null, F.lit(None).cast("double")).otherwise(val)
    drop = [f"_{p}_{c}" for c in columns for p in ("sum", "cnt", "rows", "first", "last")]
    return j.withColumns(res).drop(*drop)
