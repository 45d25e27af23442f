"""Session settings and shared output folders.

Every job in this package works in UTC: event times are instants, and calendar
days, hours and weekdays are taken in UTC.  Lineage is cut in the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so a lost executor
never loses a stage result; tables that jobs leave for others have a stable home.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "riskweave", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; all calendar logic of the jobs assumes it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, the cluster's ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it uses a folder under its
    warehouse.  On a cluster, such a folder would differ from machine to machine.
    """
    set_dir = spark.sparkContext.getCheckpointDir()
    base = set_dir or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_riskweave_checkpoints"
    if not set_dir:
        spark.sparkContext.setCheckpointDir(base)
    return base


def output_root(spark: SparkSession) -> str:
    """The folder for tables that outlast a session: ``spark.riskweave.output.dir``.

    Without that setting it lies under ``spark.checkpoint.dir`` or else under the
    warehouse.  It does not depend on the session, so later ones find the tables.
    """
    return (spark.conf.get("spark.riskweave.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """An output folder for a job.

    With a key (for example the input folder) the same job and input always map
    to the same folder, also in later sessions, so a rerun overwrites its earlier
    output; without one a fresh folder is taken.
    """
    tag = (hashlib.sha1(key.encode()).hexdigest()[:12] if key is not None
           else uuid.uuid4().hex[:12])
    return f"{output_root(spark)}/outputs/{job}/{tag}"
