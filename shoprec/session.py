"""Session helpers: building a local session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins from measured shuffle
# sizes (broadcasting a side only once its real size is known to be small)
# and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "shoprec",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session must name a shared folder, because executors on other
    machines cannot see this machine's temporary space.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="shoprec-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str, free_shuffles: bool = False):
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the plan only
    once (an unpersisted RDD checkpoint runs it a second time to write the
    files) and stores it column-wise.  The table survives executor loss.

    Spark keeps shuffle files until the driver happens to collect garbage.  With
    ``free_shuffles`` it removes those of ``df`` as soon as the table is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, str(free_shuffles or before == "true").lower())
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)


def spread_tasks(spark: SparkSession) -> int:
    """Partition count for spreading small inputs that produce large outputs.

    Used with an explicit ``repartition(n, ...)``, which AQE never coalesces:
    coalescing judges partitions by input bytes, which says nothing about how
    many rows a task will emit.
    """
    setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
    configured = int(setting) if str(setting).isdigit() else 200
    return max(configured, spark.sparkContext.defaultParallelism)
