"""Spark session settings and the shared work folder.

Intermediate tables, checkpoints and job outputs that the query functions create go under
the folder named by ``spark.checkpoint.dir``: on a cluster this must be shared storage that
every executor can reach, never a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for large graphs: adaptive execution re-plans joins and splits skewed partitions
# at run time; timestamps are UTC; no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "triangulum",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, also used for ``checkpoint()``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        # A single-machine session may use a fresh local folder of its own.
        path = tempfile.mkdtemp(prefix="triangulum-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as Parquet under a fresh path in the work folder and read it back.

    This cuts both the lineage and the logical plan: iterative jobs use it once per round,
    so neither recovery after a lost executor nor query planning grows with the rounds.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Rounds:
    """Written tables of an iterative job; earlier ones are deleted once they are used up."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._paths = spark, name, {}

    def keep(self, df):
        """Write ``df`` under a fresh path and read it back, as :func:`materialize` does."""
        path = new_work_path(self._spark, self._name)
        df.write.parquet(path)
        table = self._spark.read.parquet(path)
        self._paths[path] = table
        return table

    def drop_except(self, *tables) -> None:
        """Delete the tables that this object wrote, but for ``tables``."""
        jvm, conf = self._spark.sparkContext._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        for path, table in list(self._paths.items()):
            if not any(table is t for t in tables):
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
                del self._paths[path]
