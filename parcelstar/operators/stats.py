"""Exact order statistics per group without gathering a group in one task.

``percentile``/``median`` aggregates keep every distinct value of a group in one buffer. Here equal
values are counted first, so a price that half the rows share is one row before anything moves. The
distinct ``(group, value)`` rows are range-partitioned, and running totals of the counts, offset
by the totals of earlier partitions, tell which value holds a group's middle ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.session import checkpoint_root


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group: the middle value of the sorted non-null values, the mean of the two middle
    ones for an even count. Groups without values are absent; a null group is a group."""
    spark, order = df.sparkSession, [*groups, value]
    checkpoint_root(spark)
    counted = df.where(F.col(value).isNotNull()).groupBy(*order).agg(F.count(F.lit(1)).alias("_n"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sampled range bounds may differ between runs, so the partitioning is written once.
    ranged = counted.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum("_n").alias("_rows")) \
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    running = F.sum("_n").over(Window.partitionBy("_part").orderBy(*order))
    ranks = ranged.withColumn("_running", running).join(F.broadcast(offsets), "_part") \
        .select(F.struct(*groups).alias("_group"), F.col(value).alias("_value"), "_n", (F.col("_offset") + F.col("_running")).alias("_last"))
    middles = ranks.groupBy(F.col("_group").alias("_of")).agg(F.min(F.col("_last") - F.col("_n")).alias("_start"), F.sum("_n").alias("_size")) \
        .select("_of", (F.col("_start") + F.floor((F.col("_size") + 1) / 2)).alias("_low"), (F.col("_start") + F.floor(F.col("_size") / 2) + 1).alias("_high"))
    # A value holds the ranks after those of smaller values, up to its last one.
    return (ranks.join(middles, F.col("_group").eqNullSafe(F.col("_of")))
            .where((F.col("_last") >= F.col("_low")) & (F.col("_last") - F.col("_n") < F.col("_high")))
            .groupBy("_group").agg(F.avg("_value").alias(name)).select("_group.*", name))
