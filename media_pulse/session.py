"""Session helpers: shared work folder, size-checked broadcasts and planner settings.

Every job in the package runs on a caller-supplied ``SparkSession``.  The helpers here
never create a session of their own except :func:`local_session`, which tests and the
command line use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived lookup side (search windows, term words, per-day
# totals) may have before it is joined by shuffle instead of being broadcast.  Such a
# side grows with the number of saved searches, never with posts or articles.
BROADCAST_MAX_ROWS = 2_000_000


def local_session(app_name: str = "media-pulse", cores: str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and one-machine runs, tuned like the cluster settings."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.optimizer.windowGroupLimitThreshold", "10000")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for model files, staged files, report tables and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh private folder, which then also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="media-pulse-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised to the shared checkpoint folder (lineage cut, survives the loss
    of executors); the folder is set from ``spark.checkpoint.dir`` first if needed."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_work_dir` has named for the running job."""
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def fits_broadcast(bound_rows: int, max_rows: int | None = None) -> bool:
    """Whether a side with at most ``bound_rows`` rows may be broadcast."""
    return bound_rows <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows)


def bounded_broadcast(df: DataFrame, bound_rows: int, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when a row bound known before the join (a count of a
    small derived table, never an estimate) is at most ``max_rows``
    (:data:`BROADCAST_MAX_ROWS` by default); otherwise leave the join to a shuffle,
    where AQE can still split skewed partitions."""
    return F.broadcast(df) if fits_broadcast(bound_rows, max_rows) else df


def counted_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """:func:`bounded_broadcast` after counting ``df`` (meant for small derived tables,
    such as one row per saved search)."""
    return bounded_broadcast(df, df.count(), max_rows)


def ensure_group_limit(spark: SparkSession, k: int) -> None:
    """Let the optimizer cut top-``k`` groups before the shuffle.

    ``WindowGroupLimit`` keeps at most ``k`` rows per window group on the map side, so a
    hot group never reaches one task whole.  It only applies up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if current < k:
        spark.conf.set(key, str(k))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI of its file system (scheme and authority)."""
    p, fs = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    p, fs = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path matches a glob ``pattern``."""
    p, fs = _fs_path(spark, pattern)
    return [f.getPath().toString() for f in fs.globStatus(p) or []]


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


COMMITTED = "_COMMITTED"


def write_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet",
                     **options) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for (dynamic partition
    overwrite) and mark the table as written at least once.

    Spark stages each partition and swaps it in at commit, so a partition is never seen
    half-written; partitions without rows in ``df`` are left untouched."""
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(partition_col).format(fmt))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    p, fs = _fs_path(df.sparkSession, f"{path}/{COMMITTED}")
    if not fs.exists(p):
        fs.create(p, True).close()


def table_written(spark: SparkSession, path: str) -> bool:
    """True once :func:`write_partitions` (or a plain write) has completed at ``path``."""
    return path_exists(spark, f"{path}/{COMMITTED}") or path_exists(spark, f"{path}/_SUCCESS")
