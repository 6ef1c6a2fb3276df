"""Session settings and shared storage locations.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, converts joins to broadcast joins once a side is *measured* small
at runtime, and splits skewed join partitions.  ``recommended_conf`` lists the
settings a cluster session should carry; ``build_session`` applies them for
local runs and tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (seen lines, running counts) grows with the data: keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "linewise",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are planned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs cut their lineage there and jobs that need scratch output
    (round trips, stores built by the examples) create fresh sub-folders in it.
    A session on one machine (master ``local``) that names no folder gets a temporary
    one; on a cluster a machine-local folder would not be visible to other executors,
    so the missing setting is an error there.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: configure a shared folder "
                    "(for example on HDFS or object storage) before running this job"
                )
            directory = tempfile.mkdtemp(prefix="linewise-checkpoints-")
        context.setCheckpointDir(directory)
    return context.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Current ``spark.sql.shuffle.partitions`` as an integer."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back (lineage cut there)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
