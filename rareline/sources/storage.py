"""Shared storage for materialized intermediates and job outputs.

Intermediates are cut from their lineage by writing them once as a Parquet
table into the folder the cluster names in ``spark.checkpoint.dir`` (shared
storage), so that a lost executor never forces recomputation of a long plan
and never loses a result. A written table is computed once (a reliable RDD
checkpoint computes its plan twice unless cached) and reads back columnar,
with pruning and pushdown.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.rareline.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; registers ``spark.checkpoint.dir``
    with the SparkContext when only the setting is present."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the checkpoint
    folder and return the table read back, its lineage cut."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/rareline-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under ``spark.rareline.output.dir``;
    when that is unset, under the checkpoint folder, and failing that under
    the warehouse folder (``spark.sql.warehouse.dir``), the cluster's shared
    table location."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        try:
            root = checkpoint_dir(spark)
        except RuntimeError:
            root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/rareline/{job}/{uuid.uuid4().hex}"


def landed(df: DataFrame, job: str, out_dir: str | None = None) -> DataFrame:
    """Writes the result of ``job`` as a Parquet table, to ``out_dir`` or else to
    a fresh output folder, and returns the table read back."""
    path = out_dir or output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any Hadoop file system; none when it is absent."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def folder_bytes(spark: SparkSession, *paths: str) -> int:
    """Bytes of all files below the folders; absent ones count nothing."""
    total = 0
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total += fs.getContentSummary(folder).getLength() if fs.exists(folder) else 0
    return total


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Renames a folder that the same run wrote; parents are made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target).getParent())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")
