"""Session helpers: building a session and locating the shared work folder.

Jobs cut lineage and write their layers under one shared folder. On a cluster
that folder comes from ``spark.checkpoint.dir`` (or ``spark.playlens.root``);
only a local session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import gc
import os
import tempfile

from pyspark.sql import SparkSession

ROOT_CONF = "spark.playlens.root"


def build_session(app_name: str = "playlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    AQE stays on so Spark coalesces small shuffles and splits skewed join
    partitions at run time; the UI stays off because jobs run unattended.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.compression.codec": "snappy",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 ** 2,
               min_partitions: int = 200) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` (pass to ``build_session``).

    The initial shuffle width gives each reducer about ``target_partition_bytes``
    of the largest stage (the staging scan before partial aggregation), so no
    task spills far past executor memory; AQE then coalesces the much smaller
    post-aggregation shuffles to the same advisory size. Scan splits use the
    same target. For 100 TB this is about 400,000 initial shuffle partitions.
    """
    partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": size,
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only locally.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without one (tests, a laptop) gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="playlens-")
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    spark.conf.set(ROOT_CONF, os.path.join(local, "output"))
    return sc.getCheckpointDir()


def release_unused(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files and cached blocks of tables that nothing refers to any more.

    Spark removes them when the driver collects garbage, which a driver with
    free memory may put off while the executors' disks fill up.
    """
    gc.collect()
    spark._jvm.System.gc()


def shuffle_width(spark: SparkSession) -> int:
    """Partitions for rows that take much more memory when aggregated than when shuffled.

    Given to ``repartition``, this number stays as it is. Otherwise Spark merges partitions by their
    compressed size, and a task gets more rows than its memory holds.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def output_root(spark: SparkSession) -> str:
    """Folder under which query functions write their tables.

    ``spark.playlens.root`` wins; then a ``playlens`` folder in the shared
    ``spark.checkpoint.dir``; then a folder beside the session's checkpoint folder.
    """
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/") + "/playlens"
    checkpoints = checkpoint_dir(spark)
    return spark.conf.get(ROOT_CONF, None) or checkpoints.rstrip("/") + "-playlens"


def join_path(base: str, *parts: str) -> str:
    """Join folder names onto a local path or a URI such as ``s3a://bucket/x``."""
    out = base.rstrip("/")
    for part in parts:
        out += "/" + part.strip("/")
    return out
