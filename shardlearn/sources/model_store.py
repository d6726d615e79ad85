"""A versioned model store on shared storage, in plain Parquet folders.

    {root}/param_log/version=V/       weights (feature_id, weight, state, written_at)
    {root}/factors/version=V/         vectors (name, row_id, vector)
    {root}/history/version=V/         per-round records (round, objective, ...)
    {root}/stats/version=V/           standardization statistics
    {root}/settings/version=V/        training settings (name, value as JSON)
    {root}/model_versions/version=V/  commit record, written last

A version is complete only once its commit record exists, so readers that
filter on the registry never see a half-written model. Writing version V again
overwrites its folders: a replayed micro-batch replaces its own version.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.params import load_latest, params_as_of
from .schemas import MODEL_VERSIONS, PARAM_LOG


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, kind: str, version: int | None = None) -> str:
        base = f"{self.root}/{kind}"
        return base if version is None else f"{base}/version={int(version)}"

    # --- writing -----------------------------------------------------------
    def write(self, kind: str, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._path(kind, version))

    def write_params(self, params: DataFrame, version: int) -> None:
        cols = params.columns
        state = F.col("state") if "state" in cols else F.lit(None).cast("double")
        out = params.select(
            F.col("feature_id").cast("long"), F.col("weight").cast("double"),
            state.cast("double").alias("state"), F.current_timestamp().alias("written_at"),
        )
        self.write("param_log", out, version)

    def commit(self, version: int, writer: str = "batch", created_at: dt.datetime | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        record = self.spark.createDataFrame([(int(version), created_at or now, now, writer)], MODEL_VERSIONS)
        self.write("model_versions", record.drop("version"), version)

    def publish(self, version: int, writer: str = "batch", params: DataFrame | None = None,
                settings: dict | None = None, **artifacts: DataFrame) -> int:
        """Write a version's weights, settings and other artifacts, then record it as complete."""
        created = dt.datetime.now(dt.timezone.utc)
        if params is not None:
            self.write_params(params, version)
        if settings is not None:
            rows = [(name, json.dumps(value)) for name, value in settings.items()]
            artifacts["settings"] = self.spark.createDataFrame(rows, "name string, value string")
        for kind, df in artifacts.items():
            self.write(kind, df, version)
        self.commit(version, writer, created)
        return version

    # --- reading -----------------------------------------------------------
    def read(self, kind: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._path(kind))

    def model_versions(self) -> DataFrame:
        try:
            df = self.read("model_versions")
            return df.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_VERSIONS.fields])
        except AnalysisException:
            return self.spark.createDataFrame([], MODEL_VERSIONS)

    def param_log(self) -> DataFrame:
        try:
            df = self.read("param_log")
            return df.select(*[F.col(f.name).cast(f.dataType) for f in PARAM_LOG.fields])
        except AnalysisException:
            return self.spark.createDataFrame([], PARAM_LOG)

    def latest_version(self) -> int | None:
        row = self.model_versions().filter(F.col("committed_at").isNotNull()).agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def latest_params(self) -> DataFrame:
        return load_latest(self.param_log(), self.model_versions())

    def params_as_of(self, version: int) -> DataFrame:
        return params_as_of(self.param_log(), self.model_versions(), version)

    def settings(self, version: int) -> dict:
        return {r.name: json.loads(r.value) for r in self.read_version("settings", version).collect()}

    def read_version(self, kind: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self._path(kind, version))


class ReplaceableTable:
    """A table that is replaced as a whole: readers see all of the old contents or all of the new ones.

    Each replacement is written beside the earlier ones, and counts once its record
    is complete. A reader that has begun keeps what it has begun with.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = ModelStore(spark, root)

    def replace(self, rows: DataFrame) -> None:
        self.store.publish(self.store.next_version(), rows=rows)

    def exists(self) -> bool:
        return self.store.latest_version() is not None

    def read(self) -> DataFrame:
        version = self.store.latest_version()
        if version is None:
            raise ValueError(f"no complete table at {self.store.root}")
        return self.store.read_version("rows", version)
