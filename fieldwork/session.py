"""Session helpers: a tuned SparkSession for command-line use and the shared work folder.

Jobs never pick machine-local folders themselves. Intermediate tables, job outputs and
streaming checkpoints live under the folder the cluster names in ``spark.checkpoint.dir``
(or a folder the caller passes explicitly).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution (runtime coalescing, skew-join
# splitting, broadcast conversion from measured sizes) and UTC timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # checkpoint files of iterative jobs are removed once nothing references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "fieldwork",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the library's recommended settings.

    On a cluster, leave ``master`` as None so spark-submit decides. ``shuffle_partitions``
    should be sized so one shuffle partition holds roughly 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach, "
            "or pass explicit output paths to the job")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job writes its results: ``out_dir`` when given, else a stable folder per job
    under ``fieldwork.output.dir`` or the shared checkpoint folder, so that reruns replace
    earlier output."""
    if out_dir:
        return out_dir.rstrip("/")
    base = spark.conf.get("fieldwork.output.dir", None) or f"{checkpoint_root(spark)}/fieldwork-output"
    return f"{base.rstrip('/')}/{job}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables of one run (never reused by another run)."""
    return f"{checkpoint_root(spark)}/fieldwork-scratch/{purpose}-{uuid.uuid4().hex}"
