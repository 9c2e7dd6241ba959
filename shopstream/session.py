"""Session settings and the shared work folder.

Jobs that keep state (streams, stored report tables, lineage cuts) write under
the folder the cluster names in ``spark.checkpoint.dir``.  Only a local master
without that setting gets a private temporary folder, so that tests and
laptop runs work; on a cluster the setting is required, because a
machine-local folder does not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over this library is meant to run with.  Adaptive execution
# turns small join sides into broadcasts from measured sizes, splits skewed
# shuffle partitions (one user may hold a large share of all rows) and
# coalesces tiny ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A JSON object may repeat a member name; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "shopstream",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state and lineage cuts.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  When neither is set and the master is local, a fresh private
    folder is made and registered; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="shopstream-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return _join(checkpoint_root(spark), "shopstream", job, uuid.uuid4().hex)


def job_folder(spark: SparkSession, job: str) -> str:
    """The fixed folder of ``job`` under the shared root: a re-run replaces what it holds."""
    return _join(checkpoint_root(spark), "shopstream", job)


def path_join(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    return _join(root, *parts)
