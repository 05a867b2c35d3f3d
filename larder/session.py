"""Session settings the jobs rely on, and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job assumes: UTC clock, ANSI semantics, adaptive execution with skew handling.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# The clock of the shipped sample data; production runs pass their own as_of.
SAMPLE_AS_OF = datetime(2024, 1, 31, 12, 30, 0, tzinfo=timezone.utc)


def build_session(master: str = "local[*]", app_name: str = "larder", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for k, v in SESSION_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass
    return spark


def resolve_as_of(spark: SparkSession, as_of=None) -> datetime:
    """The job clock: explicit argument, else the ``larder.as_of`` setting, else the sample clock."""
    if as_of is None:
        as_of = spark.conf.get("larder.as_of", None)
    if as_of is None:
        return SAMPLE_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is made and registered,
    so tests and single-machine runs work; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            d = jdir.get()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="larder-")
        try:
            spark.conf.set("spark.checkpoint.dir", d)
        except Exception:
            pass
    spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    base = shared_dir(spark)
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/{name}-{stamp}-{os.getpid()}"
