"""Reading per-recording sample files written as CSV or Parquet.

Calibrated samples are often kept as one file per recording. ``read_sample_files``
reads a list of files or glob patterns as one table: files of one layout are
read by a single multi-path scan (Spark splits the files over tasks), and
groups of different layouts are combined by column name, missing columns
becoming NULL. Paths that match nothing are skipped; reading nothing at all
is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layout of a calibrated sample file as the calibration job writes it (CSV or Parquet).
CALIBRATED_FILE_SCHEMA = T.StructType(
    [T.StructField("recording_id", T.LongType()), T.StructField("subject_id", T.StringType()),
     T.StructField("ts", T.TimestampType()), T.StructField("idx", T.LongType()),
     T.StructField("behavior", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in (
        "acc_x", "acc_y", "acc_z", "static_x", "static_y", "static_z", "dynamic_x", "dynamic_y", "dynamic_z", "vedba")]
)


def _read(spark: SparkSession, paths: Sequence[str], fmt: str, schema: T.StructType | None) -> DataFrame:
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(list(paths))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(list(paths))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path or pattern matches anything; any other error is raised."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_sample_files(
    spark: SparkSession,
    groups: Sequence[Sequence[str]],
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    with_source: bool = False,
) -> DataFrame:
    """One table from groups of paths; each group shares a layout and is one scan.

    ``with_source`` adds ``source_file``, the file each row came from.
    """
    frames = []
    for paths in groups:
        present = [p for p in paths if _exists(spark, p)]
        if not present:
            continue
        df = _read(spark, present, fmt, schema)
        if with_source:
            df = df.withColumn("source_file", F.col("_metadata.file_path"))
        frames.append(df)
    if not frames:
        raise FileNotFoundError(f"no readable sample files among {list(groups)}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
