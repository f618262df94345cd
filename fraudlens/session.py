"""Session helpers: table paths, the shared work folder and recommended settings."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed partitions at run time; zone-less timestamps stay zone-less.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(k, v)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when its files give fewer splits than cores.

    A feed delivered as a few large row groups is otherwise parsed by a few
    tasks while the other cores wait. On large tables the scan already has
    many more splits than cores and this adds nothing (no shuffle).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a session in one local machine without either gets a scratch folder;
    a cluster must name one, since its executors don't see each other's disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir (or "
                "SparkContext.setCheckpointDir) to a folder every executor can reach."
            )
        base = tempfile.mkdtemp(prefix="fraudlens-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/fraudlens/{job}/{uuid.uuid4().hex}"


# Staged tables that this process wrote and has not removed yet.
_STAGED: list[str] = []


# Called when staged tables are removed, by modules that remember some of them.
_ON_RELEASE: list[Callable[[], None]] = []


def on_release(forget: Callable[[], None]) -> None:
    """Have ``forget`` called whenever staged tables are removed, so that none is read afterwards."""
    _ON_RELEASE.append(forget)


def staged_dir(spark: SparkSession) -> str:
    """A new folder under the shared one for files that live until ``release_staged`` or the end of the process."""
    path = new_output_dir(spark, "stage")
    _STAGED.append(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared folder and read it
    back, so lost executors do not force a recomputation of its whole lineage.

    The rows are computed once (an RDD checkpoint runs a second job over
    them), and later readers of the table prune columns and push filters
    into the scan. The table lives until ``release_staged`` or the end of the
    process.
    """
    path = staged_dir(df.sparkSession)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_staged(spark: SparkSession) -> int:
    """Remove every staged table that this process wrote; call it once their results are written.

    Jobs that run afterwards derive what they need anew; DataFrames returned
    before can't be read any more. Returns the number of tables removed.
    """
    for forget in _ON_RELEASE:
        forget()
    removed = 0
    while _STAGED:
        path = spark._jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed


@atexit.register
def _release_at_exit() -> None:
    spark = SparkSession.getActiveSession() if _STAGED else None
    if spark is not None and spark.sparkContext._jsc is not None:
        release_staged(spark)


def folder_state(spark: SparkSession, folder: str) -> int:
    """A number that changes when files under a folder are added, removed or rewritten."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    state = []
    while files.hasNext():
        f = files.next()
        state.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(state)))
