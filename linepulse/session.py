"""Session helpers: a tuned builder and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # local mode runs everything in the driver JVM; on a cluster set executor memory instead
    "spark.driver.memory": "8g",
    # keep fewer finished-query records (their plan descriptions) in the driver
    "spark.sql.ui.retainedExecutions": "50",
}


def build_session(master: str = "local[*]", app: str = "linepulse", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# session settings the jobs rely on (month and day buckets in UTC, adaptive execution),
# applied to a submitted session only where the submitter did not set them
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def submitted_session(app: str = "linepulse") -> SparkSession:
    """The session of a spark-submit run: its master, resources and settings kept as submitted."""
    spark = SparkSession.builder.appName(app).getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in RUNTIME_DEFAULTS.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state (checkpoints, versioned tables,
    streaming progress) write below it. On a cluster it must be set on the session,
    because a machine-local folder would not survive the loss of an executor; a
    local-mode session without one gets a new folder on its own disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # a single-machine session: its own disk is the shared folder
        path = tempfile.mkdtemp(prefix="linepulse-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` under the shared checkpoint folder and continue from the copy.

    Used where a result is read many times (iterative searches), so later jobs neither
    recompute a long plan nor depend on executors that may be gone. A cluster session
    needs a configured checkpoint folder.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
