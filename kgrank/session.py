"""Where kgrank keeps intermediate tables, and how it sizes its shuffles.

Iterative and multi-stage jobs cut their lineage by writing tables (or
reliable checkpoints) into the shared folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at storage every executor can reach; in
local mode, when it is unset, a private folder under the system temp dir is
created and registered so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering one in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kgrank-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/kgrank/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used for explicit repartitioning."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively remove a folder that this library created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
