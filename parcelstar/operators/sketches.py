"""Bounded-memory summaries: frequent items (Misra-Gries) computed per partition and merged.

A Misra-Gries summary with ``k`` counters over ``n`` items underestimates every count by at
most ``n / (k + 1)``; summaries of separate partitions merge by adding counters and trimming
back to ``k``, keeping the same bound over the total. Each task holds at most ``k`` counters
(plus one Arrow batch), whatever the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _trim(counts: pd.Series, k: int) -> pd.Series:
    """Merge step: keep the k largest counters, lowered by the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    counts = counts.sort_values(ascending=False)
    cut = counts.iloc[k]
    kept = counts.iloc[:k] - cut
    return kept[kept > 0]


def frequent_items(df: DataFrame, column: str, k: int) -> DataFrame:
    """``(item, count_estimate, total)`` for the surviving counters of ``column`` (nulls
    are no item but count in ``total``). ``count_estimate`` ≤ true count ≤ ``count_estimate + total / (k + 1)``."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column].dropna()
            seen += len(batch)
            counters = _trim(counters.add(values.value_counts(), fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": list(counters.index) + [None],
                            "count": list(counters.values.astype("int64")) + [0],
                            "seen": [0] * len(counters) + [seen]})

    partial = df.select(column).mapInPandas(summarise, "item string, count long, seen long")
    # Per-partition summaries hold at most k + 1 rows each; merging adds counters per item.
    merged = partial.groupBy("item").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))
    total = merged.agg(F.sum("seen").alias("total"), F.lit(1).alias("_one"))
    items = merged.where(F.col("item").isNotNull()).withColumn("_one", F.lit(1))
    # ``total`` is a single row, so broadcasting it is bounded.
    return items.join(F.broadcast(total), "_one").select(
        "item", F.col("count").alias("count_estimate"), "total")
