"""Small file-system helpers over Hadoop's FileSystem (HDFS, S3A, local...).

Jobs write their outputs under a run folder inside the shared folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hconf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(hconf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_parquet(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a Parquet file or a folder holding Parquet files."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    if fs.isFile(p):
        return True
    return any(
        st.getPath().getName().endswith(".parquet") for st in fs.listStatus(p)
    )


def children(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it doesn't exist."""
    fs, p = _fs_and_path(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.isFile(p))


def remove_own(spark: SparkSession, path: str, made: set[str]) -> None:
    """Delete ``path`` recursively, but only if this run created it."""
    if path not in made:
        raise ValueError(f"refusing to delete {path}: not created by this run")
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables.

    Read from ``spark.checkpoint.dir``, which a cluster sets to a shared
    folder. Only a local-mode session without it (one machine, so a local
    folder is shared by all executors) gets a new folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(HDFS, an object store or a path every executor can reach)"
            )
        import tempfile

        base = tempfile.mkdtemp(prefix="cliplake-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the work root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one job run."""
    return f"{work_root(spark)}/cliplake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def dropping_shuffles(spark: SparkSession):
    """Queries started inside delete their shuffle files as they end. Otherwise
    those stay on the executors' disks until Spark's driver happens to collect
    garbage, which a job of many steps can't wait for."""
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


class Scratch:
    """Intermediate tables of one run, written to a folder of its own in the
    shared work root. A lost executor costs no earlier table, and the size of a
    written table is known, so joins broadcast it only while it is small."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.made = spark, run_folder(spark, name), set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, written and read back."""
        path = f"{self.root}/{name}"
        with dropping_shuffles(self.spark):
            df.write.parquet(path)
        self.made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that nothing reads any more."""
        path = f"{self.root}/{name}"
        remove_own(self.spark, path, self.made)
        self.made.discard(path)

    def keep_only(self, *names: str) -> None:
        """Delete all tables but ``names``, once nothing reads them any more."""
        for path in self.made - {f"{self.root}/{name}" for name in names}:
            self.drop(path.removeprefix(f"{self.root}/"))


def single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``. The file stream source lists a
    folder or a glob; a single file is streamed through such a glob."""
    return path[:-1] + "[" + path[-1] + "]"


def materialize(df):
    """Checkpoint ``df`` to the work root, cutting its lineage.

    Columns are re-aliased first, so the checkpointed rows carry attributes of
    their own and can be joined back against the plans they came from.
    """
    from pyspark.sql import functions as F

    ensure_checkpoint_dir(df.sparkSession)
    return df.select(*[F.col(c).alias(c) for c in df.columns]).checkpoint(eager=True)


def signature(spark: SparkSession, path: str) -> tuple:
    """(length, modification time) of a file or of every file under a folder,
    to tell whether a table changed."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return ()
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))
