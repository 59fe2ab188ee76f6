"""Where jobs keep the tables they write.

Jobs that cut lineage or persist results write them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage on a cluster).
Only a local session without that setting gets a fresh temporary folder,
which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local runs."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc is not None:
            root = sc.getConf().get("spark.checkpoint.dir", None)
        if root and sc is not None:
            sc.setCheckpointDir(root)
    if not root:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "so that written tables survive the loss of an executor"
            )
        root = tempfile.mkdtemp(prefix="credence-")
        if sc is not None:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
        else:
            spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/credence/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    The written table cuts the lineage, so later passes (model fits read
    their input many times) re-read files instead of recomputing the
    shuffle that produced them, and survive lost executors.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so it is a cheap guard before
    broadcasting a side whose size is not known in advance.
    """
    return df.limit(max_rows + 1).count() <= max_rows
