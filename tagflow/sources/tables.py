"""Fixed schemas of the raw tables and a reader that applies them.

Loggers, field sheets and observers deliver these tables; a job reads them
with the schema below instead of inferring one, so a malformed file fails
loudly at the scan instead of silently changing a column type downstream.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "acc_samples": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("recording_id", T.LongType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("accX", T.DoubleType()),
        T.StructField("accY", T.DoubleType()),
        T.StructField("accZ", T.DoubleType()),
    ]),
    "recordings": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("recording_id", T.StringType()),
        T.StructField("logger_id", T.StringType()),
    ]),
    "deployments": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("recording_id", T.StringType()),
        T.StructField("animal_id", T.StringType()),
        T.StructField("logger_id", T.StringType()),
        T.StructField("deployed_at", T.TimestampType()),
        T.StructField("retrieved_at", T.TimestampType()),
        T.StructField("site", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]),
    "animals": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("animal_id", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("mass_g", T.DoubleType()),
        T.StructField("wing_mm", T.DoubleType()),
        T.StructField("capture_site", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("remarks", T.StringType()),
    ]),
    "observations": T.StructType([
        T.StructField("obs_seq", T.LongType()),
        T.StructField("recording_id", T.StringType()),
        T.StructField("behaviour", T.StringType()),
        T.StructField("start_dt_real", T.TimestampType()),
        T.StructField("stop_dt_real", T.TimestampType()),
        T.StructField("observer", T.StringType()),
    ]),
    "calib_poses": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("orientation", T.StringType()),
        T.StructField("acc_x", T.DoubleType()),
        T.StructField("acc_y", T.DoubleType()),
        T.StructField("acc_z", T.DoubleType()),
    ]),
    "calib_wide": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("acc_x_up", T.DoubleType()),
        T.StructField("acc_x_down", T.DoubleType()),
        T.StructField("acc_y_up", T.DoubleType()),
        T.StructField("acc_y_down", T.DoubleType()),
        T.StructField("acc_z_up", T.DoubleType()),
        T.StructField("acc_z_down", T.DoubleType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Field notes that a study may not have: without poses samples stay uncalibrated, without a field sheet there are no subjects.
OPTIONAL_TABLES = frozenset({"deployments", "animals", "observations", "calib_poses", "calib_wide"})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its fixed schema; an absent optional table is empty."""
    try:
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
    except AnalysisException as e:
        if name in OPTIONAL_TABLES and e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], RAW_SCHEMAS[name])
        raise


class Tables:
    """Lazy access to the raw tables of one data folder.

    ``sample_filter`` (a predicate on ``recording_id``) is applied to
    ``acc_samples`` and ``recording_ids`` (a one-column table of ids)
    restricts ``recordings``. Optional tables named in ``absent`` are taken
    as empty without looking for them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, sample_filter: Column | None = None,
                 recording_ids: DataFrame | None = None, absent: Collection[str] = ()):
        self.spark = spark
        self.data_dir = data_dir
        self.sample_filter = sample_filter
        self.recording_ids = recording_ids
        self.absent = OPTIONAL_TABLES.intersection(absent)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name in self.absent:
            return self.spark.createDataFrame([], RAW_SCHEMAS[name])
        df = read_table(self.spark, self.data_dir, name)
        if name == "acc_samples" and self.sample_filter is not None:
            df = df.filter(self.sample_filter)
        if name == "recordings" and self.recording_ids is not None:
            ids = self.recording_ids.select(F.col("recording_id").alias("id"))
            df = df.join(ids, "id", "left_semi")
        return df
