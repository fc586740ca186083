"""Session settings and the shared work folder.

The library never changes a caller's session on its own.  :func:`local_session`
builds a session for tests and local runs with the settings the jobs are
designed for: adaptive execution (runtime broadcast of small measured sides,
skew-join splitting, partition coalescing) and Arrow batches for the few steps
that run Python on executors.

Jobs that write tables or cut lineage use :func:`work_dir`, which is the
folder named by ``spark.checkpoint.dir``: on a cluster that setting names
shared storage that every executor can reach.  Only a local session without
the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Archive bytes travel to Python in Arrow batches; bound a batch by size,
    # not only by row count, so large archives never share one batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cidspark") -> SparkSession:
    """A local session configured for the report jobs (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode, a fresh temporary folder is made and registered as the
    checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "the report jobs write tables and checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="cidspark-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of :func:`work_dir` for one run of a job."""
    base = work_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    This cuts lineage like a checkpoint, computes ``df`` only once, and the
    result outlives lost executors.  With ``parts`` each value of these columns gets
    a folder of its own, and a filter on them reads only the folders it needs.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
