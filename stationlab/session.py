"""Session helpers: a local session for development and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import hashlib
import math
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.stationlab.output.dir"


def local_session(app_name: str = "stationlab", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, adaptive execution, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also set as the session's checkpoint folder.

    On a cluster this setting must name storage every executor can reach. Only a local-mode session without
    the setting gets a fresh temporary folder of its own, as in tests and development.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current is not None:
        # setCheckpointDir adds a unique sub-folder; its parent is the folder that was named.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage before running stationlab jobs")
    folder = tempfile.mkdtemp(prefix="stationlab-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a job run over ``tables_dir`` writes its tables: ``spark.stationlab.output.dir`` or the shared folder.

    The path is stable for a job and input folder, so a rerun replaces the previous run's output.
    """
    base = spark.conf.get(OUTPUT_CONF, None) or f"{shared_dir(spark)}/stationlab-output"
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}/{job}"


def cluster_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024, shuffled_share: float = 0.05) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of readings.

    Scan splits and shuffle partitions target ``partition_bytes`` each so a task's data fits executor memory
    with room to spill. Most jobs shuffle partial sums of station-days, a small ``shuffled_share`` of the input;
    raise it for jobs on the hourly grid, which shuffle about as much as they read. Adaptive execution merges small partitions and splits skewed ones (a station or file
    holding a large share of all rows) at run time. The jobs checkpoint small intermediate tables (file
    labels, count tables, derived daily tables); checkpoint files are removed once nothing references them.
    Pass these when the session is created: some are read only at start-up.
    """
    partitions = max(200, math.ceil(input_bytes * shuffled_share / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
