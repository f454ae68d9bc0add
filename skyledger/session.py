"""Session helpers: where jobs write, and how they cut lineage.

Jobs that write results or cut lineage use the shared folder the cluster names
in ``spark.checkpoint.dir``. It is read from the session and never invented
here, so outputs always land on storage every executor can reach.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("skyledger")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the
    context's checkpoint folder. Without either, jobs that write refuse to run."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder "
            "(HDFS, object store or NFS) that every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/skyledger/{job}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where ``job`` writes its files: ``out_dir``, where a run replaces what the
    one before left, or a fresh folder. The place is logged."""
    folder = out_dir.rstrip("/") if out_dir else run_folder(spark, job)
    log.info("%s writes to %s", job, folder)
    return folder


def cut_lineage(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and return the
    written copy.

    Later uses read the files (with pruning and pushdown) instead of
    recomputing the plan, and a lost executor costs a re-read rather than a
    re-run. Unlike an eager ``checkpoint()``, the plan is computed once.
    """
    path = f"{run_folder(df.sparkSession, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cluster_settings() -> dict[str, str]:
    """Settings recommended for running the jobs at scale. They are not
    applied by the library: the cluster's session owns its configuration."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions (for example writes of different
    outputs) from separate threads, so their jobs share the cluster instead
    of queueing behind each other. Returns each task's result by name; the
    first failure is raised after all tasks have finished."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    return {name: future.result() for name, future in futures.items()}
