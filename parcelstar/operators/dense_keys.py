"""Dense 1..N numbering in a global order without a single-partition window.

``row_number() OVER (ORDER BY x)`` moves every row to one task. Instead the rows are range
partitioned on the order columns (Spark samples the bounds, so partitions stay balanced, and
joins small neighbours), sorted within each partition and numbered locally; a table with one count per partition
(bounded by the partition count, so it is safe to broadcast) gives each partition its offset.

The local numbering and the per-partition counts must come from one and the same
materialisation: the sampled range bounds depend on the order in which rows arrive, which a
shuffle does not fix. The narrow numbered frame is therefore written to the shared folder for
intermediate tables before the counts are taken. Only the order columns and the
caller's ``carry`` columns are written, never the whole wide row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.llm.tables import save


def dense_index(df: DataFrame, order: Sequence[str], name: str, carry: Sequence[str] = (),
                num_partitions: int | None = None) -> DataFrame:
    """Return ``carry + order + [name]`` where ``name`` numbers the rows 1..N in ascending
    ``order`` (nulls first). Rows equal in ``order`` get distinct numbers in an arbitrary
    order among themselves."""
    cols = [*dict.fromkeys([*carry, *order])]
    ranged = (df.select(*cols)
              .repartitionByRange(*([num_partitions] if num_partitions else []), *order)
              .sortWithinPartitions(*order)
              .withColumn("_dk_part", F.spark_partition_id())
              .withColumn("_dk_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    ranged = save(ranged, "numbered")
    counts = ranged.groupBy("_dk_part").agg(F.count(F.lit(1)).alias("_dk_n"))
    offsets = counts.select(
        "_dk_part",
        F.coalesce(F.sum("_dk_n").over(
            Window.orderBy("_dk_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_dk_offset"))
    return (ranged.join(F.broadcast(offsets), "_dk_part")
            .select(*cols, (F.col("_dk_offset") + F.col("_dk_local") + F.lit(1)).alias(name)))
