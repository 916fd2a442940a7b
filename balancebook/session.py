"""Session helpers: shared checkpoint folder, reliable checkpoints and run folders.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  When that setting is absent (a
local session, as in tests) a fresh local folder is taken; on a cluster an
absent setting is an error, because a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set from the session's configuration."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="balancebook-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    jsc = spark.sparkContext._jsc
    if jsc is not None and not jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/balancebook/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared folder and reading it back.

    The table survives executor loss like a reliable checkpoint, but the plan
    runs once (an eager ``checkpoint()`` runs it once for the action and again
    to write), and the read-back gets file statistics for planning.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/balancebook/table-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    written._checkpoint_path = path
    return written


def release(*tables: DataFrame) -> None:
    """Delete tables that ``checkpoint_df`` wrote, once everything that reads them is written itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table._checkpoint_path)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; one without a scheme belongs to the cluster's default file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing an earlier one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        out.write(text.encode())
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None where there is none."""
    if not path_exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
