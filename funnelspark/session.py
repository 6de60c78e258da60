"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job of this library expects; AQE re-plans joins and splits
# skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "funnelspark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local session for trying the library on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF, **{"spark.sql.shuffle.partitions": str(shuffle_partitions)})
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or a directory set on
    the context). Only a local-mode session without one gets a fresh temporary
    folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor shares")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelspark-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for ``name`` under the shared checkpoint folder.

    With ``spark.checkpoint.dir`` set, the same job writes to the same place in
    every session, so reruns and restarts find their earlier output.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir")
    base = configured or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/funnelspark/{name}"
