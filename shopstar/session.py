"""Where jobs keep intermediate and output tables.

Everything a job writes for itself goes under the shared folder the session
names in ``spark.checkpoint.dir`` (a cluster-wide file system on a cluster),
never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    A cluster session must name one.  A local-mode session (one machine, so
    a local folder is shared by every task) without one gets a fresh
    temporary folder, kept for the life of the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        app = spark.sparkContext.applicationId
        root = _local_roots.setdefault(app, tempfile.mkdtemp(prefix="shopstar-"))
    return root.rstrip("/")


_local_roots: dict[str, str] = {}


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/shopstar/{purpose}-{uuid.uuid4().hex[:12]}"


# Session settings for running the warehouse at scale.  Adaptive execution
# re-plans joins from measured sizes (a side is broadcast only once it is
# known to be small), coalesces small shuffle partitions and splits skewed
# ones (one seller holds about a tenth of all order lines, one product a few
# percent).  Independent table builds run as concurrent jobs, so the fair
# scheduler shares executors between them.  Streaming deduplication keeps its
# keys in RocksDB, off the JVM heap.
SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.ansi.enabled": "true",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
