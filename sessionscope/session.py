"""Session settings the jobs assume, and the shared folder for written intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sessionscope", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and skew-join handling on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs that cut lineage or keep progress write below this folder, so the data
    survives the loss of any executor. The setting belongs to the cluster; a job never
    invents a machine-local folder of its own.
    """
    context = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or context.getConf().get("spark.checkpoint.dir", None)
            or context.getCheckpointDir())
    if not root and context.master.startswith("local"):
        # A single-machine session: its local disk is the only, and so the shared, disk.
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage with a reliable checkpoint.

    Used for small, bounded intermediates that several later stages read (a ranking,
    the turns of the top sessions), so their plans are not re-run by every consumer.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
