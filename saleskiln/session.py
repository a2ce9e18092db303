"""Session helpers: the settings every job assumes and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC calendar arithmetic and adaptive execution, which
# coalesces small shuffle partitions, splits skewed join partitions and only
# broadcasts a join side after measuring it at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app: str = "saleskiln",
                  shuffle_partitions: int = 8) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and lineage cuts below it, so every
    executor sees them and a lost executor never takes data with it.  The setting is
    read from the session; callers such as tests set it only where it is unset.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/saleskiln/{name}/{uuid.uuid4().hex}"


def shared_table(df, name: str):
    """Write ``df`` once into a fresh shared folder and return the written table.

    Used where one query reads the same derived table in several branches, so the
    landed text is parsed once rather than once per branch.
    """
    from saleskiln.sources.tables import staged
    return staged(df, new_run_dir(df.sparkSession, name))
