"""Session settings and the shared work folder.

Every job that writes (survivor tables, logs, quarantines, stream checkpoints) writes under a
fresh folder inside the session's work folder. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; only a local-mode session without that setting gets a private
temporary folder, and the setting is then filled in so ``checkpoint()`` works too.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution (skew splitting and
# partition coalescing), no automatic broadcast decisions from file-size estimates (joins that
# broadcast do so explicitly, after counting), and UTC so timestamps print the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Plans and job records the session keeps for inspection; long sessions run many jobs.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
}


def build_session(master: str | None = None, app_name: str = "lethe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint folder). A
    local-mode session without one gets a new private folder; a cluster session without one is
    an error, because a machine-local folder would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lethe jobs")
    folder = tempfile.mkdtemp(prefix="lethe-work-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A path that does not exist yet, unique to one run of ``job``, inside the work folder."""
    stamp = datetime.now(timezone.utc).replace(tzinfo=None).strftime("%Y%m%dT%H%M%S")
    path = f"{work_dir(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:10]}"
    if path.startswith("/") or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(os.path.dirname(local), exist_ok=True)
    return path
