"""Session helpers: table locations, a shared work folder and a local session.

Jobs that cut lineage or keep streaming state write under the folder Spark
names in ``spark.checkpoint.dir`` (the cluster's shared storage).  Only a
local session without that setting gets a private folder, so that tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table as a file stream, whether it is one file or a folder of files."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has cores.

    Decoding JSON or exploding pixel arrays is CPU work per row; a table
    stored as one large row group would otherwise be decoded by one task.
    A scan with at least as many splits as the cluster has cores is returned
    unchanged; any other one is shuffled once.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def workspace(spark: SparkSession) -> str:
    """Shared folder for checkpoints, state and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a private folder is created and registered as the
    checkpoint folder; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="hotgrid-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared workspace."""
    return f"{workspace(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | str = "*", partitions: int = 8,
                  app: str = "hotgrid") -> SparkSession:
    """A local session with the settings the library expects.

    UTC session time (dates of message timestamps are UTC dates), adaptive
    query execution with skew-join handling, and no web UI.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("HOTGRID_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
