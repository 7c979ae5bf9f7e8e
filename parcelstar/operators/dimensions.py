"""Dimension extraction with dense first-seen keys, and null-safe key lookup."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.dense_keys import dense_index


def build_dimension(rows: DataFrame, natural_key: Sequence[str], key_name: str,
                    order_col: str = "src_ord") -> DataFrame:
    """Distinct natural-key tuples numbered 1..N in order of their first ``order_col``.

    Nulls are equal to each other (grouping semantics). The ``min`` aggregate is combined
    map-side, so a hot member costs one row per partition before the shuffle.
    """
    members = rows.groupBy(*natural_key).agg(F.min(order_col).alias("_first_ord"))
    keyed = dense_index(members, ["_first_ord"], key_name, carry=natural_key)
    return keyed.select(*natural_key, F.col(key_name).cast("int").alias(key_name),
                        F.col("_first_ord"))


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def attach_key(rows: DataFrame, dim: DataFrame, natural_key: Sequence[str], key_name: str,
               how: str = "left") -> DataFrame:
    """Attach ``key_name`` from ``dim`` to ``rows`` by null-safe equality on the natural key.

    The dimension's columns are renamed first, so rows and dimension may share lineage. The
    join strategy is left to adaptive execution: small dimensions are broadcast at run time
    after their size is measured; large ones are sort-merge joined with skewed partitions
    split.
    """
    renamed = dim.select(*[F.col(c).alias(f"_dim_{c}") for c in natural_key], F.col(key_name))
    cond = null_safe_condition(rows, renamed, [(c, f"_dim_{c}") for c in natural_key])
    joined = rows.join(renamed, cond, how)
    return joined.drop(*[f"_dim_{c}" for c in natural_key])
