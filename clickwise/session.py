"""Session helpers: where jobs keep their outputs and lineage cuts.

Jobs that write tables or checkpoints put them under the shared folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be set by whoever runs
the job (it has to be visible to every executor); only a local-mode session
without it gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.conf.get("spark.checkpoint.dir", None) or None
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder (``spark.checkpoint.dir``).

    When it is unset and the session runs in local mode, a private temporary
    folder is created and registered as the checkpoint folder.  On a cluster an
    unset folder is an error, because a machine-local path is not shared.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="clickwise-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path ``<work_dir>/<name>/<random id>`` for one run."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


# Settings a production session should carry; applied by the caller that builds
# the session, never changed by operators.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Sizing for a cluster session from the bytes a job reads and the cores it has.

    Scan splits and post-shuffle partitions aim at ``partition_bytes`` (256 MiB
    by default), which a task can aggregate in memory and spill when it must.
    The initial shuffle partition count covers the whole input at that size (at
    least twice the cores); adaptive execution then coalesces small partitions
    and splits skewed ones at run time.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    size = f"{partition_bytes // (1024 ** 2)}m"
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * partition_bytes // (1024 ** 2)}m",
    }


def local_session(app: str = "clickwise", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with the recommended settings (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
