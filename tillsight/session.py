"""Session helpers: a sensible local session and durable work folders."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (partition
# coalescing and skew-join splitting), UTC for every date derived from a
# timestamp, and Arrow for the few Python batches.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (resend ids, per-day rows) in RocksDB: spills to disk,
    # checkpoints incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tillsight") -> SparkSession:
    """A local session for trying the library on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It is read from the session (``spark.checkpoint.dir`` or the folder set
    with ``SparkContext.setCheckpointDir``).  A session that names none uses
    a folder below its warehouse, which its executors share as well; jobs
    never write to a machine's own temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tillsight/{label}-{uuid.uuid4().hex[:12]}"


def read_stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The Parquet files below ``folder``; no rows if nothing was written there yet.

    Any other failure is raised: a ledger that cannot be read is not an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Folders that materialize() wrote in this process and discard() may remove.
_written: dict[int, str] = {}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once and stores it columnar and compressed; a lost executor re-reads the
    shared files instead of recomputing the steps before them.
    """
    spark = df.sparkSession
    folder = work_folder(spark, label)
    df.write.mode("errorifexists").parquet(folder)
    back = spark.read.schema(df.schema).parquet(folder)
    back._tillsight_folder = folder
    _written[id(back)] = folder
    return back


def discard(*frames: DataFrame) -> None:
    """Remove the files behind frames from ``materialize`` that no later step reads.

    Only folders this process wrote itself are removed; other frames are
    left alone.
    """
    for df in frames:
        folder = df.__dict__.get("_tillsight_folder")
        if folder and _written.pop(id(df), None) == folder:
            jvm, context = df.sparkSession._jvm, df.sparkSession.sparkContext
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
