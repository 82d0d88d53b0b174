"""Where jobs put the files they write.

Jobs that stage Avro files, create tables or keep streaming checkpoints need a
folder every executor can reach.  On a cluster that is the shared folder named
by ``spark.checkpoint.dir``; the folder of each run is a fresh sub-folder, so
repeated runs never see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Folders handed out by work_path in this process; only these may be removed.
_made_here: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job files, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new folder path under the shared root, unique to this call."""
    leaf = "/".join(p.strip("/") for p in parts if p)
    path = f"{shared_root(spark)}/ingestflow/{uuid.uuid4().hex}/{leaf}".rstrip("/")
    _made_here.add(path)
    return path


def remove_work_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder that :func:`work_path` gave out in this process; refuse any other path."""
    if path not in _made_here:
        raise ValueError(f"{path} was not made by this run")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    removed = fs.delete(hpath, True)
    _made_here.discard(path)
    return bool(removed)


PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffles start with about one partition per 256 MB of input (at least three
    waves of tasks) and adaptive execution merges small ones and splits
    skewed join partitions; scans read about 256 MB per task.
    """
    partitions = max(3 * cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    }


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def tune_for_input(spark: SparkSession, path: str) -> dict[str, str]:
    """Apply :func:`scale_conf` for the tables under ``path``; return what was set."""
    conf = scale_conf(folder_bytes(spark, path), spark.sparkContext.defaultParallelism)
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
