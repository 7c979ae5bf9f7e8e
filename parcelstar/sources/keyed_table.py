"""A stored table with merges by key.

Rows lie in buckets by the hash of their key. A merge reads the buckets that new rows fall into,
combines stored and new rows, and writes those buckets again under the merge's own number; other
buckets are left alone, and nothing is overwritten. Readers take the newest version of each bucket.
Merging under a number again starts from the versions before it, so a repeated or interrupted
merge has the effect of one. Older versions may be deleted once no reader needs them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.llm.tables import save


@dataclass
class KeyedTable:
    """A table at ``path`` whose rows have the columns of ``schema``, among them ``key``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str = "id"
    buckets: int = 32

    def _versions(self, before: int | None) -> dict[int, int]:
        """Newest version of each bucket. Only partition values are read."""
        rows = self._stored()
        if rows is None:
            return {}
        if before is not None:
            rows = rows.where(F.col("_version") < before)
        return {r["_bucket"]: r["_version"] for r in rows.groupBy("_bucket").agg(F.max("_version").alias("_version")).collect()}

    def _stored(self) -> DataFrame | None:
        schema = T.StructType([*self.schema.fields, T.StructField("_version", T.LongType()), T.StructField("_bucket", T.IntegerType())])
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, or those ``before`` a version; of some ``buckets`` only, if given."""
        by_version: dict[int, list[int]] = {}
        for bucket, version in self._versions(before).items():
            if buckets is None or bucket in buckets:
                by_version.setdefault(version, []).append(bucket)
        if not by_version:
            return self.spark.createDataFrame([], self.schema)
        newest = F.lit(False)
        for version, held in by_version.items():
            newest |= (F.col("_version") == version) & F.col("_bucket").isin(held)
        return self._stored().where(newest).select(*self.schema.names)

    def next_version(self) -> int:
        return max(self._versions(None).values(), default=-1) + 1

    def merge(self, version: int, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Merge ``rows`` as number ``version`` and return the buckets that changed. ``combine`` makes the new
        rows of some keys out of all their stored and added ones."""
        added = save(rows.select(*self.schema.names), "added-rows")
        touched = sorted(r[0] for r in added.select(self._bucket()).distinct().collect())  # as many as there are buckets at most
        if touched:
            self.replace(version, touched, combine(self.read(version, touched).unionByName(added)))
        return touched

    def replace(self, version: int, buckets: list[int], rows: DataFrame) -> None:
        """Write ``rows`` as all rows of ``buckets``, each of which must have some."""
        if buckets:
            rows.select(*self.schema.names, self._bucket().alias("_bucket")).write.mode("overwrite") \
                .partitionBy("_bucket").parquet(f"{self.path}/_version={version}")

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets)).cast("int")
