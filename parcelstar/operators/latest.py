"""Keep the latest row per key in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is last in ``order``.

    Written as an aggregate (``max_by``) rather than a ``row_number`` window so that Spark
    combines map-side: a key delivered millions of times is reduced to one row per input
    partition before the shuffle, and no task has to hold a hot key's whole history.
    Ties in ``order`` must only occur between identical rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    packed = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_latest"))
    return packed.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])
