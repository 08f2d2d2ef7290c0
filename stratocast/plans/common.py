"""Helpers shared by the jobs: output folders under the shared checkpoint root."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from stratocast.session import checkpoint_root


def output_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job writes its results.

    ``out_dir`` when given; otherwise a new folder for this run under the cluster's
    shared checkpoint root, so executors on any host can read and write it.
    """
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/stratocast-output/{job}-{uuid.uuid4().hex[:12]}"
