"""Where jobs write: the cluster's shared checkpoint folder, or the warehouse."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for durable intermediate output.

    ``spark.checkpoint.dir`` when set (a cluster-wide, fault-tolerant location).
    Without it, a session in local mode uses the SQL warehouse folder; on a
    cluster that folder may lie on one machine's disk, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output under the shared root."""
    return os.path.join(shared_root(spark), "sitepulse", *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run (streaming checkpoints start clean per run)."""
    return job_dir(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def materialize(df, *parts: str):
    """Write ``df`` once as Parquet in a fresh folder under the shared root and read it back.

    Cuts lineage like a reliable checkpoint, but computes the plan once
    (``checkpoint()`` without caching computes it twice: to count, then to write).
    """
    return Scratch(df.sparkSession, *parts).save("all", df)


class Scratch:
    """Intermediate tables of one run, in a fresh folder under the shared root.

    Tables that are no longer read can be dropped; the rest goes when the
    application ends, since results returned to a caller may still read it.
    """

    def __init__(self, spark: SparkSession, *parts: str):
        self._spark = spark
        self.path = run_dir(spark, "stages", *parts)
        fs, path = _hadoop(spark, self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)  # takes folders that exist

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once and read it back: cuts lineage, and survives lost executors."""
        schema, path = df.schema, f"{self.path}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self._spark.read.schema(schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote."""
        for name in names:
            fs, path = _hadoop(self._spark, f"{self.path}/{name}")
            fs.delete(path, True)


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a URI: one without a scheme lies on the session's default file system."""
    fs, p = _hadoop(spark, path)
    uri = fs.makeQualified(p).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file:///") else uri


def materialize_flagged(df, flag: str, *parts: str):
    """Like :func:`materialize`, partitioned by the boolean column ``flag``.

    Returns the read-back frame and whether any row has ``flag`` true, found by
    looking for that partition's folder rather than by running a count.
    """
    spark = df.sparkSession
    path = f"{Scratch(spark, *parts).path}/all"
    schema = df.schema
    df.write.mode("errorifexists").partitionBy(flag).parquet(path)
    return spark.read.schema(schema).parquet(path), exists(spark, f"{path}/{flag}=true")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS or object store)."""
    fs, p = _hadoop(spark, path)
    return fs.exists(p)


def numbered_folders(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers n of the folders ``<column>=<n>`` under ``path`` that hold Parquet files, in order."""
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(p)]
    numbers = sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{column}="))
    # only the newest can be one that was cut short
    while numbers and not fs.globStatus(_hadoop(spark, f"{path}/{column}={numbers[-1]}/*.parquet")[1]):
        numbers.pop()
    return numbers
