"""Session helpers: a configured SparkSession and per-run work folders.

Jobs that must write intermediate tables, models or stream checkpoints put them
under the folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared file system every executor can reach.  Only when that setting is absent
and Spark runs in local mode does a local temporary folder stand in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_SEED = 42


def build_session(app_name: str = "polarity", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, models and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, a local
    temporary folder is used, but only for a local master; a cluster must name a
    shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="polarity-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/polarity/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def move_to_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    if path_exists(spark, target):
        raise FileExistsError(target)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.rename(path(source), path(target)):
        raise OSError(f"cannot rename {source} to {target}")


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_rows(df):
    """Spread a batch table over at least the cluster's default parallelism.

    Per-row text work is CPU-bound; a table read from a few large row groups
    would otherwise run it in a few tasks.  Inputs that already have enough
    partitions (any large input) pass through without a shuffle.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small derived tables that are counted and then joined: the count
    and the join read the same stored rows, and a lost executor does not
    recompute the scan behind them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
