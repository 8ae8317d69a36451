"""Session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "dwellframe", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset and let ``spark-submit`` decide; the
    shuffle partition count should then follow the data size (AQE coalesces
    small partitions and splits skewed ones at run time).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if master and master.startswith("local"):
        # Local mode runs every task inside the driver JVM.
        defaults["spark.driver.memory"] = "16g"
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the shared folder for this library's outputs.

    With ``fresh`` a unique run folder is appended, so concurrent or repeated
    runs never overwrite each other's files.
    """
    tail = "/".join(parts)
    path = f"{shared_dir(spark)}/dwellframe/{tail}"
    return f"{path}/run-{uuid.uuid4().hex[:12]}" if fresh else path
