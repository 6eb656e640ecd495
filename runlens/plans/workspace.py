"""Output folders for jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from runlens.session import checkpoint_dir


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runlens/{label}-{uuid.uuid4().hex}"
