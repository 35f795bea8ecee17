"""Python worker configuration for running this package's code on executors."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from foldcast.sources.scratch import is_local

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable by Python workers and limit the Arrow batch size.

    On a cluster the package is installed or passed with `--py-files`; a local session may have
    imported it from a source checkout. A batch size limit already set on the session is preserved.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)
    if is_local(spark):
        worker_env = spark.sparkContext.environment
        paths = [
            path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
        ]
        if (repo_root := str(Path(__file__).resolve().parents[1])) not in paths:
            worker_env["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
