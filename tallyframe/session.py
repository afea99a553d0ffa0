"""Table loading, shared working folders and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by the session.

    Every executor can read it, so it is where intermediate tables, checkpoints and job
    outputs of the reports go. The library never picks a machine-local folder itself.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by the cluster")
    return found.rstrip("/")


def scratch(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) under the shared folder for one run of ``label``."""
    return f"{shared_dir(spark)}/tallyframe/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and returns a DataFrame over it.

    The result no longer depends on its upstream plan, so a lost executor re-reads the
    checkpoint instead of recomputing, and iterative jobs keep their plans short.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_settings(input_bytes: int, cores: int, target_partition_bytes: int = 512 << 20) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``cores`` task slots.

    Scan splits and shuffle partitions aim at ``target_partition_bytes`` each so a task's
    share fits executor memory; adaptive execution then coalesces small shuffle partitions
    (aggregates shuffle only partial rows) and splits skewed join partitions. Broadcasts are
    left to the checked lookups. Streaming state goes to RocksDB, which keeps large state
    (stream de-duplication) on local disk instead of the JVM heap. Spark removes checkpoints
    that no DataFrame needs any more. Pass the result to
    ``SparkSession.builder.config(map=...)`` when the session is created.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
