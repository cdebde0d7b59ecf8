"""Reading corpus tables and cutting lineage with tables on the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagflow.session import run_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")


def map_frames(df: DataFrame, use: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]], schema: str) -> DataFrame:
    """``df.mapInPandas(use, schema)`` that keeps whole numbers exact.

    pandas turns a column of integers with a null into floats, which changes
    ids above 2^53. Here such a column holds Python integers and None.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in use(batch.to_pandas(integer_object_nulls=True) for batch in batches):
            yield pa.RecordBatch.from_pandas(frame, schema=arrow, preserve_index=False)

    return df.mapInArrow(run, schema)


class Stages:
    """Tables that one job writes to the shared folder and reads again.

    Reading a stored table instead of a cached one means that a lost executor
    costs a task, not the stages before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.written = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
