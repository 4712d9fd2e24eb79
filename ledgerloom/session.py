"""Session helpers: configuration that every job relies on, and where jobs write."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the jobs assume: ANSI arithmetic (errors instead of silent overflow),
# UTC session time, adaptive execution to coalesce small shuffles and split
# skewed partitions, and the legacy charset switch so cp932 files can be read.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_ROOT_KEY = "spark.ledgerloom.output.dir"


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of DEFAULT_CONF to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.legacy.javaCharsets"):
        try:
            spark.conf.set(key, DEFAULT_CONF[key])
        except Exception:  # static or locked settings keep their value
            pass


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    Taken from ``spark.ledgerloom.output.dir`` when set, else a ``ledgerloom``
    folder inside the session's warehouse directory, which on a cluster is
    shared storage.
    """
    configured = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/ledgerloom"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the output root is registered
    as the checkpoint directory so ``DataFrame.checkpoint()`` works.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or (output_root(spark) + "/_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(path: str) -> str:
    """Short stable tag for an input folder, used to keep outputs of different inputs apart."""
    norm = os.path.normpath(str(path))
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of one job for one input folder."""
    return f"{output_root(spark)}/{job}/{input_tag(data_dir)}"


def checkpointed(df):
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    For small aggregates that a job reads from many branches (one row per
    seller and month, say): later stages read the stored rows instead of
    recomputing the inputs, and a lost executor does not send the job back
    to the source scans.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
