"""Session-level settings the library reads.

Nothing here starts a session: callers pass their own.  Two locations matter:

* ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``): shared
  storage where lineage is cut with ``DataFrame.checkpoint``.
* ``spark.postlab.storage.base``: where jobs that persist results (model saves,
  staged corpus folders, published tables) write.  When unset, a
  ``postlab`` folder under the checkpoint directory is used, which is shared
  storage on a cluster.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STORAGE_KEY = "spark.postlab.storage.base"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    Read from the context or from ``spark.checkpoint.dir``.  A session on a
    local master with neither gets a fresh temporary folder (it has only one
    machine); on a cluster a missing setting is an error, since lineage must
    be cut on shared storage.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="postlab-checkpoints-")
        if configured:
            sc.setCheckpointDir(configured)
    if not configured:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir to shared storage "
            "before running jobs that cut lineage."
        )
    return configured


def storage_base(spark: SparkSession) -> str:
    """Base URI for tables and models written by jobs."""
    base = spark.conf.get(STORAGE_KEY, None)
    if base:
        return base.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/postlab"


def job_location(spark: SparkSession, job: str, source: str) -> str:
    """A stable location for one job's outputs over one input location."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{storage_base(spark)}/{job}/{tag}"


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Queries that run inside are planned with ``settings``; afterwards the session has its own again."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
