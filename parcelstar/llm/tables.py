"""Reading the text tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.session import scratch_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder for intermediate tables and return it read back.

    What follows starts from the files, so neither a second reader nor a lost executor repeats
    the work behind them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> F.Column:
    """crc32 of the id as text, modulo ``folds``: a split that every job repeats alike."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows: those whose key has the smallest hash. Reruns agree."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)
