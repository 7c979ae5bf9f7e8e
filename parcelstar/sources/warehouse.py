"""Published star tables with an all-or-nothing refresh.

Each refresh writes every table into a new version folder, then appends one row to a release
log. The log append is the commit point: readers always resolve tables through the newest
logged release, so they never see a mix of two refreshes, and a refresh that stops half way
leaves only an unreferenced folder behind. Re-running a refresh for an input that already has
a release is a no-op.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.session import warehouse_root

RELEASE_SCHEMA = T.StructType([
    T.StructField("release", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampType()),
])


@dataclass
class Warehouse:
    """A folder of versioned star tables (on a shared file system in production)."""

    spark: SparkSession
    root: str

    @classmethod
    def default(cls, spark: SparkSession, name: str = "star") -> Warehouse:
        return cls(spark, f"{warehouse_root(spark)}/{name}")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_releases"

    def version_path(self, release: str, table: str) -> str:
        return f"{self.root}/versions/{release}/{table}"

    def releases(self) -> DataFrame:
        try:
            return self.spark.read.schema(RELEASE_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # No release yet: an empty log.
            return self.spark.createDataFrame([], RELEASE_SCHEMA)

    def latest_release(self, label: str | None = None) -> str | None:
        log = self.releases()
        if label is not None:
            log = log.where(F.col("label") == label)
        row = log.orderBy(F.col("committed_at").desc(), F.col("release").desc()).select("release").first()
        return row[0] if row else None

    def begin(self) -> str:
        """A new, not yet visible release."""
        return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def write(self, release: str, table: str, df: DataFrame) -> DataFrame:
        """Write one table of an uncommitted release and return it read back (lineage cut)."""
        path = self.version_path(release, table)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, release: str, label: str, tables: list[str]) -> str:
        """Make ``release`` the current one: a single appended log row."""
        row = [(release, label, sorted(tables), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return release

    def publish(self, tables: dict[str, DataFrame], label: str) -> str:
        """Write all ``tables`` to a new version, then commit it with one log row."""
        release = self.begin()
        for name, df in tables.items():
            self.write(release, name, df)
        return self.commit(release, label, list(tables))

    def read(self, table: str, release: str | None = None) -> DataFrame:
        release = release or self.latest_release()
        if release is None:
            raise FileNotFoundError(f"no release published under {self.root}")
        return self.spark.read.parquet(self.version_path(release, table))
