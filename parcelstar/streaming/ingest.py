"""Continuous jobs over the landing zone.

Streams read record files as they land and keep their place in a checkpoint, so a stopped job goes on
where it was, and a batch cut short is done again with the same number and the same files. Tables
are merged under that number, which makes the effect of every batch exactly once. Late pages are
folded in whenever they land.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.sources.keyed_table import KeyedTable
from parcelstar.sources.tables import PROPERTY_RECORDS_SCHEMA, SOURCE_ORDER

STATE_COLUMNS = ["id", "formattedAddress", "zipCode", "lastSaleDate", "lastSalePrice", "fetched_at",
                 "page_no", "page_pos"]
_STATE_SCHEMA = T.StructType([PROPERTY_RECORDS_SCHEMA[c] for c in STATE_COLUMNS]
                             + [T.StructField("deliveries", T.LongType()), T.StructField("first_fetched_at", T.TimestampType())])


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Record files of the landing zone as a stream with the declared schema. Without ``files_per_batch`` all that
    has landed makes one batch."""
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(PROPERTY_RECORDS_SCHEMA).options(**limit).parquet(landing_dir)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand all that has landed to ``handler``, batch by batch."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- current state

def _latest_state(rows: DataFrame) -> DataFrame:
    others = [c for c in STATE_COLUMNS if c != "id"]
    return rows.groupBy("id").agg(
        F.max_by(F.struct(*others), F.struct(*SOURCE_ORDER)).alias("_row"),
        F.sum("deliveries").alias("deliveries"), F.min("first_fetched_at").alias("first_fetched_at")) \
        .select("id", *[F.col(f"_row.{c}").alias(c) for c in others], "deliveries", "first_fetched_at")


def ingest_current_state(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                         files_per_batch: int | None = 1) -> None:
    """Run (or resume) the ingestion of ``landing_dir`` into ``target``, which holds one row an id: its latest
    delivery, how often it was delivered, and when first."""
    table = KeyedTable(spark, target, _STATE_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*STATE_COLUMNS, F.lit(1).cast("bigint").alias("deliveries"), F.col("fetched_at").alias("first_fetched_at"))
        table.merge(batch_id, _latest_state(new), _latest_state)

    run_batches(landing_stream(spark, landing_dir, files_per_batch), upsert, checkpoint)


def read_current_state(spark: SparkSession, target: str) -> DataFrame:
    return KeyedTable(spark, target, _STATE_SCHEMA).read()


# ---------------------------------------------------------------- counts by fetch day

def count_deliveries(spark: SparkSession, landing_dir: str, checkpoint: str, files_per_batch: int | None = 1) -> None:
    """Run (or resume) a streaming count of every delivery in ``landing_dir``.

    The counts live in the stream's own state, one small row for each delivery, since copies of a page
    must be known again however late they land. There is no watermark, so none is dropped."""
    late = F.col("landed_at") >= F.col("fetched_at") + F.expr("INTERVAL 1 DAY")
    deliveries = landing_stream(spark, landing_dir, files_per_batch).select(
        F.to_date("fetched_at").alias("fetch_day"), "id", "page_no", "page_pos", late.alias("late"))
    counts = deliveries.groupBy(*deliveries.columns).count()
    query = (counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def fetch_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per fetch day: deliveries (copies once), distinct ids, and deliveries that landed a day or more after
    they were fetched, from the state that ``count_deliveries`` keeps."""
    seen = spark.read.format("statestore").load(checkpoint).select("key.*")
    return seen.groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("distinct_ids"), F.count_if("late").alias("late_records"))


# ---------------------------------------------------------------- pages behind a watermark

_PAGES = "page_no bigint, fetched_at timestamp, landed_at timestamp, records bigint, watermark timestamp, discarded boolean"


def judge_pages(spark: SparkSession, landing_dir: str, target: str, checkpoint: str, lateness: str = "1 day",
                files_per_batch: int | None = 1) -> None:
    """Compare every page with the watermark at its arrival: the latest fetch time of earlier batches, less
    ``lateness``. That is when a stream with this watermark would discard it."""
    def judge(batch: DataFrame, batch_id: int) -> None:
        try:
            earlier = spark.read.schema(f"{_PAGES}, batch_id bigint").parquet(target).where(F.col("batch_id") < batch_id)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            earlier = spark.createDataFrame([], _PAGES)
        mark = earlier.agg((F.max("fetched_at") - F.expr(f"INTERVAL {lateness}")).alias("watermark"))
        pages = batch.groupBy("page_no", "fetched_at", "landed_at").agg(F.count(F.lit(1)).alias("records"))
        judged = pages.crossJoin(F.broadcast(mark))  # a single row
        judged.withColumn("discarded", F.coalesce(F.col("fetched_at") <= F.col("watermark"), F.lit(False))) \
            .write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    run_batches(landing_stream(spark, landing_dir, files_per_batch), judge, checkpoint)


def watermark_report(spark: SparkSession, target: str) -> DataFrame:
    """Per fetch day: records counted under the watermark, records discarded, and the pages these came on."""
    return spark.read.schema(_PAGES).parquet(target).groupBy(F.to_date("fetched_at").alias("fetch_day")).agg(
        F.sum(F.when(~F.col("discarded"), F.col("records")).otherwise(0)).alias("counted"),
        F.sum(F.when(F.col("discarded"), F.col("records")).otherwise(0)).alias("discarded"),
        F.array_sort(F.collect_set(F.when(F.col("discarded"), F.col("page_no")))).alias("late_pages"))
