"""Session settings and table access shared by the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# measured sizes (broadcast only below the threshold, sort-merge with skew
# splitting above it) and coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Batch jobs need no web UI; stage and task times are in the event log.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "platewatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(source_dir: str, name: str) -> str:
    """Where an input table lies: a Parquet file or a folder of part files."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_path(source_dir: str, name: str) -> str:
    """An input table's path for ``readStream``: a pattern that matches only it.

    Spark streams from a folder or from what a pattern matches, but not from the path of a single file.
    """
    path = table_path(source_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def table_fingerprint(spark: SparkSession, source_dir: str, name: str) -> str:
    """Digest of the names, sizes and times of an input table's files; it changes when the table does."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().getName(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints under it, so that they survive
    the loss of any executor.  It must be set by the deployment.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder and return it."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def store_dir(spark: SparkSession, source_dir: str, kind: str = "store") -> str:
    """Folder under the shared folder holding the tables built from ``source_dir``."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/platewatch/{kind}-{digest}"
