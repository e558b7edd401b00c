"""Session helpers: a sensible local/cluster session and shared scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chainlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    ``spark.checkpoint.dir`` is left as configured by the cluster; jobs that
    write scratch tables or stream state read it from the session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (required)."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return base.rstrip("/")


_scratch: set[str] = set()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/chainlens/{purpose}-{uuid.uuid4().hex[:12]}"
    _scratch.add(path)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a scratch folder as Parquet, which takes less room than a checkpoint, and read from there."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_dir`` named in this process; nothing may still read it."""
    _scratch.remove(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
