"""The common first steps of every job, built once per job as lazy plans.

``Inputs`` reads the raw tables of one data folder and exposes the derived
tables most jobs start from: typed ordered samples, canonical observations,
labelled samples, subjects and calibration parameters. Nothing is computed
until a job runs an action; a table used twice in one job is one plan.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators.labels import label_samples
from tagflow.session import ensure_utc
from tagflow.sources.calibration import apply_calibration, estimate_calibration, params_dict
from tagflow.sources.deployments import attach_subject
from tagflow.sources.observations import canonical_observations
from tagflow.sources.samples import ingest_samples
from tagflow.sources.tables import Tables


class Inputs:
    """Derived input tables of one data folder.

    ``sample_filter`` restricts the raw sample rows (by ``recording_id``)
    right at the scan and ``recording_ids`` the registered recordings, so a
    job can work on a subset of whole recordings. ``absent`` names optional
    tables that the job must do without.
    """

    def __init__(self, spark: SparkSession, data_dir: str, sample_filter: Column | None = None,
                 recording_ids: DataFrame | None = None, absent: Collection[str] = ()):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir, sample_filter, recording_ids, absent)

    @cached_property
    def samples(self) -> DataFrame:
        """Usable samples of known recordings, with ``idx`` and ``n_rec``."""
        return ingest_samples(self.tables.acc_samples, self.tables.recordings)

    @cached_property
    def all_samples(self) -> DataFrame:
        """Samples with a parseable time, whether or not the recording is registered."""
        return ingest_samples(self.tables.acc_samples, None)

    @cached_property
    def intervals(self) -> DataFrame:
        return canonical_observations(self.tables.observations, self.tables.recordings)

    @cached_property
    def labelled(self) -> DataFrame:
        """``samples`` with ``behavior`` from the observation intervals."""
        return label_samples(self.samples, self.intervals)

    @cached_property
    def subjects(self) -> DataFrame:
        return attach_subject(self.tables.recordings, self.tables.deployments)

    @cached_property
    def params(self) -> dict[str, float]:
        """Calibration parameters from the long-layout pose readings."""
        return params_dict(estimate_calibration(self.tables.calib_poses))

    @cached_property
    def calibrated(self) -> DataFrame:
        return apply_calibration(self.samples, self.params)

    @cached_property
    def calibrated_labelled(self) -> DataFrame:
        """``labelled`` with calibrated axes."""
        return apply_calibration(self.labelled, self.params)

    def recording_lengths(self, samples: DataFrame | None = None) -> DataFrame:
        s = self.samples if samples is None else samples
        return s.groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_rec"))
