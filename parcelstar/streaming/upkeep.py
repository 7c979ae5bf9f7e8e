"""A star that stays current with the landing stream, without nightly rebuilds.

Members of a dimension get their key when they first appear and keep it for good: new ones are
numbered on from the last. The fact holds the latest record of each property, looked up against the
members known by then.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.functions import md5_key
from parcelstar.llm.tables import save
from parcelstar.operators import attach_key, dense_index, latest_per_key
from parcelstar.plans.snapshot import clean
from parcelstar.plans.star import FULL_DIMENSIONS, FULL_FACT_COLUMNS, dimension_output, star_columns
from parcelstar.sources.keyed_table import KeyedTable
from parcelstar.sources.tables import PROPERTY_RECORDS_SCHEMA, SOURCE_ORDER
from parcelstar.streaming.ingest import landing_stream, run_batches

_KEYS = [key for _, key in FULL_DIMENSIONS.values()]
_FACT_SCHEMA = T.StructType([
    T.StructField("property", T.StringType()), T.StructField("dated", T.BooleanType()), *[PROPERTY_RECORDS_SCHEMA[c] for c in SOURCE_ORDER],
    *[T.StructField(c, T.IntegerType() if c in _KEYS else T.LongType() if c == "id" else T.DoubleType()) for c in FULL_FACT_COLUMNS]])


class LiveStar:
    """The star's tables below ``path``. Every batch adds its new members in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._fact = KeyedTable(spark, f"{path}/fact", _FACT_SCHEMA, key="property")
        self._types = clean(spark.createDataFrame([], PROPERTY_RECORDS_SCHEMA)).schema

    def members(self, name: str, before: int | None = None) -> DataFrame:
        """A dimension's natural key and its lasting key, of all batches or those ``before`` one."""
        columns, key = FULL_DIMENSIONS[name]
        schema = T.StructType([self._types[c] for c in columns] + [T.StructField(key, T.IntegerType())])
        try:
            rows = self._spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(f"{self._path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._spark.createDataFrame([], schema)
        return (rows if before is None else rows.where(F.col("batch_id") < before)).select(*schema.names)

    def _add_members(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Keys of the members that ``rows`` have. The dimension grows with every batch, so it is looked up once,
        by the distinct members of this one."""
        columns, key = FULL_DIMENSIONS[name]
        known = self.members(name, batch_id)
        last = known.agg(F.max(key)).first()[0] or 0
        met = rows.groupBy(*columns).agg(F.min(F.struct(*SOURCE_ORDER)).alias("_first"))
        met = save(attach_key(met, known, columns, key), "members-met")
        new = dense_index(met.where(F.col(key).isNull()).select(*columns, "_first.*"), SOURCE_ORDER, "_n", carry=columns) \
            .select(*columns, (F.col("_n") + last).cast("int").alias(key))
        path = f"{self._path}/{name}/batch_id={batch_id}"
        new.write.mode("overwrite").parquet(path)
        return met.where(F.col(key).isNotNull()).select(*columns, key).unionByName(self._spark.read.schema(new.schema).parquet(path))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of delivered records; a repeated batch changes nothing."""
        rows = save(latest_per_key(star_columns(batch), "id", SOURCE_ORDER).withColumn("dated", F.col("sale_ts").isNotNull()), "batch-rows")
        dated, undated = rows.where("dated"), rows.where("NOT dated")
        for name, (columns, key) in FULL_DIMENSIONS.items():
            dated = attach_key(dated, self._add_members(name, rows.where("dated"), batch_id), columns, key)
        # A property whose latest record has no sale date leaves the fact, so that record is kept too.
        both = dated.unionByName(undated, allowMissingColumns=True).withColumn("property", F.col("id"))
        self._fact.merge(batch_id, both.withColumn("id", md5_key("property")), lambda r: latest_per_key(r, "property", SOURCE_ORDER))

    def fact(self) -> DataFrame:
        return self._fact.read().where("dated").select(*FULL_FACT_COLUMNS)

    def dimension(self, name: str) -> DataFrame:
        """A dimension as published. Members that no current record has any more stay, with their keys."""
        return dimension_output(name, self.members(name), FULL_DIMENSIONS[name][1])


def keep_star(spark: SparkSession, landing_dir: str, path: str, checkpoint: str, files_per_batch: int | None = 1) -> LiveStar:
    """Run (or resume) the upkeep of the star at ``path`` with all that has landed in ``landing_dir``."""
    star = LiveStar(spark, path)
    run_batches(landing_stream(spark, landing_dir, files_per_batch), star.add, checkpoint)
    return star
