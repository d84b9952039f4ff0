"""Spark session settings and the shared folder for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Staging tables can be heavily skewed toward one item id. Split skewed join partitions even
    # when that introduces an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run of the item package generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

_LOCAL_FOLDER_SETTING = "spark.loadgate.localScratchDir"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("loadgate")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder when it is unset.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get(_LOCAL_FOLDER_SETTING, None)
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="loadgate-")
    spark.conf.set(_LOCAL_FOLDER_SETTING, folder)
    return folder


def run_concurrently(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Apply ``func`` to each item on up to ``max_workers`` threads and return results in input order.

    Running independent Spark jobs concurrently uses executors that would sit idle during straggler tasks.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
