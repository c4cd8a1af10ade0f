"""Stateful first arrivals and exactly-once outputs for stream jobs.

Events may arrive however late and resent copies must count once, as their
earliest copy. :func:`first_arrivals` is a streaming aggregation by key that
keeps, in Spark's state store, the key's earliest copy (smallest arrival
time, with the columns a job needs) and the micro-batch times at which the
key was first and last seen (``current_timestamp()`` is the micro-batch
time). In update mode each micro-batch hands over its changed keys;
:func:`new_in_batch` keeps those first seen in this batch -- each event
exactly once, as its earliest copy even when several copies share the
batch. State lookups touch only the batch's keys, however long the stream.
On restart Spark re-runs an uncommitted batch with the same input, state
version and batch time.

A :class:`BatchTable` is an append-only Parquet table with one folder per
micro-batch (``batch_id=<n>``). A batch whose folder is complete
(``_SUCCESS`` present) is not written again, and views collapse any row a
crashed attempt left twice, so each output row counts once. Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from rareline.sources.storage import folder_bytes, list_folder, path_exists

BATCH_COLUMN = "batch_id"


class BatchTable:
    """Append-only table of per-micro-batch outputs under ``path``."""

    def __init__(self, path: str, schema: StructType | str):
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        return path_exists(spark, f"{self._batch_path(batch_id)}/_SUCCESS")

    def batches(self, spark: SparkSession, after: int = -1) -> list[int]:
        """The complete batches later than ``after``, in order."""
        found = (name.partition("=")[2] for name in list_folder(spark, self.path))
        return sorted(b for b in map(int, filter(str.isdigit, found)) if b > after and self.committed(spark, b))

    def size(self, spark: SparkSession, batches: Sequence[int]) -> int:
        """Bytes that the batches take."""
        return folder_bytes(spark, *map(self._batch_path, batches))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Lands ``df`` as batch ``batch_id`` unless that batch is complete."""
        if not self.committed(df.sparkSession, batch_id):
            df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("append").parquet(
                self._batch_path(batch_id)
            )

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All landed rows with their ``batch_id``; None before the first batch."""
        if not path_exists(spark, self.path):
            return None
        full = StructType(self.schema.fields + [StructField(BATCH_COLUMN, IntegerType())])
        return spark.read.schema(full).parquet(self.path)

    def first_per_key(self, spark: SparkSession, key: str) -> DataFrame:
        """One row per key, from the earliest batch that landed it."""
        rows = self.read(spark)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        others = [f.name for f in self.schema.fields if f.name != key]
        packed = F.min(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in others])).alias("_v")
        picked = rows.groupBy(key).agg(packed)
        return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in others]).select(*[f.name for f in self.schema.fields])

    def once_per_batch(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Rows with a repeat from a crashed attempt collapsed: one per
        (keys, batch)."""
        rows = self.read(spark)
        if rows is None:
            return spark.createDataFrame([], StructType(self.schema.fields + [StructField(BATCH_COLUMN, IntegerType())]))
        return rows.dropDuplicates([*keys, BATCH_COLUMN])


def first_arrivals(stream: DataFrame, key: str, columns: Sequence[str], arrival: str | None = None) -> DataFrame:
    """Streaming aggregation by ``key``: ``_first``, the earliest copy (by
    ``arrival``, then by the other columns) of ``columns``, and
    ``_first_seen`` / ``_last_seen``, the micro-batch times at which the key
    was first and last seen. Run it in update mode and pass each batch's
    changes through :func:`new_in_batch`."""
    ordered = ([arrival] if arrival else []) + [c for c in columns if c not in (key, arrival)]
    seen = stream.withColumn("_seen", F.current_timestamp())
    return seen.groupBy(key).agg(
        F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )


def new_in_batch(changed: DataFrame, key: str) -> DataFrame:
    """The keys of a micro-batch's changes that were seen for the first time
    in this batch, each as its earliest copy (flattened)."""
    return changed.where(F.col("_first_seen") == F.col("_last_seen")).select(key, "_first.*")


def run_to_end(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    query_name: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Runs ``handler`` on every micro-batch of ``stream`` until all data
    available now is processed (``availableNow`` trigger), keeping progress
    and operator state in ``checkpoint`` so that the next run resumes after
    the last committed batch. For a continuously running job use
    ``start_stream``."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query


def start_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str = "1 minute",
    output_mode: str = "update",
) -> StreamingQuery:
    """Starts ``handler`` on micro-batches every ``interval``; returns the
    running query."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def file_stream(spark: SparkSession, folder: str, schema: str | StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a declared
    schema; files are taken oldest first, all that have arrived or
    at most ``files_per_batch`` at a time."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
