"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from credence.sources.tables import table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep large state on disk; a query keeps the setting it starts with."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a Parquet table: a folder of files, or one file.

    New files dropped into the folder arrive as new micro-batches. The
    schema is taken from the table as it is now, since streams need one
    up front.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = urlparse(path).scheme in ("", "file")
    if local and os.path.isfile(urlparse(path).path or path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, table_path(data_dir, name), max_files_per_trigger)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to drain its input, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def latest_per_key(snapshots: DataFrame, keys: list[str], batch: str = "batch") -> DataFrame:
    """From per-batch snapshots, each key's row of its latest batch."""
    values = [c for c in snapshots.columns if c not in keys and c != batch]
    latest = snapshots.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(batch)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
