"""Helpers for the shared checkpoint directory, which holds intermediate results that must survive executor loss."""

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetpulse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for this run under the checkpoint directory."""
    return (
        output_dir
        or f"{get_checkpoint_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that plans that read it more than once do not recompute it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Call :func:`materialize`, then clean up the upstream shuffles of ``df``. No running job may share them.

    Without this cleanup, shuffle files stay on the executors' disks until JVM garbage collection happens to run.
    """
    checkpointed_df = materialize(df)
    plan = df._jdf.queryExecution().executedPlan()
    cleaner = df.sparkSession._jsc.sc().cleaner()
    # RDD.cleanShuffleDependencies would miss shuffles upstream of a broadcast.
    if plan.nodeName() == "AdaptiveSparkPlan" and cleaner.isDefined():
        for shuffle_id in list(plan.context().shuffleIds()):
            cleaner.get().doCleanupShuffle(shuffle_id, True)
    return checkpointed_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of otherwise idle executors."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def add_package_to_worker_path() -> None:
    """Let local-mode workers import this package from a source checkout. On a cluster, use --py-files instead."""
    context = SparkContext.getOrCreate()
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


class TempFolders:
    """Manage uniquely named temporary folders. An instance can delete only the paths that it generated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def new(self, prefix: str) -> str:
        self._paths.add(path := f"{prefix}-{uuid.uuid4().hex}")
        return path

    def hand_over(self, temp_dir: str, target_dir: str) -> None:
        """Move the contents of a managed ``temp_dir`` into ``target_dir``, which must have no conflicting names."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, target_dir)
        for name in list_children(self._spark, temp_dir):
            source = _resolve_hadoop_path(self._spark, f"{temp_dir}/{name}")[1]
            target = hadoop_path.suffix(f"/{name}")
            if (
                temp_dir not in self._paths
                or file_system.exists(target)
                or not file_system.rename(source, target)
            ):
                raise OSError(f"{temp_dir}/{name} cannot be moved to {target_dir}.")

    def keep_only(self, paths_to_keep: set[str]) -> None:
        for path in self._paths - paths_to_keep:
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
        self._paths &= paths_to_keep


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. An unreachable file system raises an error instead of returning False."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
