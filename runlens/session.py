"""Session helpers: the settings every runlens job assumes."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings runlens relies on. UTC keeps timestamp literals and dates stable;
# AQE re-plans joins and splits skewed shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "runlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with runlens' recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Reads the session's checkpoint directory, then the ``spark.checkpoint.dir``
    setting. Where neither is set, a local session gets one under the SQL
    warehouse directory; on a cluster that could be a disk of one machine, so
    there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not sc.master.split("[")[0] == "local":
            raise RuntimeError("No checkpoint directory: set spark.checkpoint.dir to a shared folder")
        configured = f"{warehouse.rstrip('/')}/runlens-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
