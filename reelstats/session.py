"""Session-level helpers: the shared work folder and file-system operations.

Jobs that write intermediate or final tables need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the
helpers below read it from the running session and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder of the session (its checkpoint folder).

    A local-mode session without one gets a fresh temporary folder. On a cluster
    a missing setting raises ``RuntimeError``: set ``spark.checkpoint.dir`` to
    shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session: its one executor shares the machine, so a
        # fresh temporary folder is reachable by every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared work folder: set spark.checkpoint.dir to a folder all executors can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work root, unique to this call."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, staging: str, final: str) -> bool:
    """Move a completely written folder to its final name in one rename.

    Returns ``False`` and leaves both folders alone when ``final`` already
    exists, so a finished table is never overwritten.
    """
    fs, src = _fs_and_path(spark, staging)
    _, dst = _fs_and_path(spark, final)
    if fs.exists(dst):
        return False
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staging} as {final}")
    return True


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


class Materializer:
    """Writes intermediate tables to the shared work folder to cut lineage.

    Each ``save`` runs the plan once, stores it as Parquet under a fresh folder
    and returns a DataFrame reading it, so later iterations start from files
    rather than from a growing plan; a lost executor costs a re-read, not a
    recomputation. ``release`` deletes the tables this object wrote, except the
    ones it is told to keep.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = new_run_dir(spark, name)
        self.n = 0
        self.paths: list[str] = []

    def save(self, df):
        path = f"{self.base}/t{self.n:05d}"
        self.n += 1
        df.write.mode("errorifexists").parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def release(self, keep: int = 0) -> None:
        """Delete all but the ``keep`` most recent tables written by this object."""
        drop = self.paths[: len(self.paths) - keep] if keep else self.paths
        for p in drop:
            remove_own_dir(self.spark, p)
        self.paths = self.paths[len(drop):]
