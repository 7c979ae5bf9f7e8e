"""Session settings and shared storage locations.

Every job relies on a UTC session clock (sale instants are normalised to UTC) and on
adaptive query execution (runtime broadcast of small dimensions, skew-join splitting of hot
owners and ZIP codes, partition coalescing).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.parcelstar.warehouse.dir"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "parcelstar",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Sale instants and fetch days are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder for published tables.

    ``spark.parcelstar.warehouse.dir`` when set, else a ``parcelstar`` folder inside the
    session's ``spark.sql.warehouse.dir`` (a shared file system on a cluster).
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "parcelstar")
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a folder under the warehouse only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    root = conf or _join(warehouse_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run's intermediate tables."""
    return _join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def input_tag(tables_dir: str) -> str:
    """Short stable tag of an input folder, so state kept for one input is never mixed with
    state kept for another."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
